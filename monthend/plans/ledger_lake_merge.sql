-- The ledger extract merged into an empty lake table: every distinct entry once, in DuckDB SQL.
SELECT DISTINCT * FROM bonus_logs
