-- Distinct payments of the month before 2024-07-15, in DuckDB SQL.
SELECT DISTINCT id, created_at FROM partner_order_payments
WHERE created_at >= TIMESTAMP '2024-06-01 00:00:00' AND created_at < TIMESTAMP '2024-07-01 00:00:00'
