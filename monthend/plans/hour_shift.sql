-- Every ledger timestamp moved 6 hours back, with its ledger month, in DuckDB SQL.
SELECT id, created_at, created_at - INTERVAL 6 HOUR AS shifted_at, strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') AS ledger_month
FROM bonus_logs
