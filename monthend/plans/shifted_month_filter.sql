-- Distinct ledger entries of the ledger month before 2024-07-15 (06:00 to 06:00), in DuckDB SQL.
SELECT DISTINCT id, created_at FROM bonus_logs
WHERE created_at >= TIMESTAMP '2024-06-01 06:00:00' AND created_at < TIMESTAMP '2024-07-01 06:00:00'
