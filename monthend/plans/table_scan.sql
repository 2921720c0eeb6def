-- Rows and columns of each source table, in DuckDB SQL.
SELECT t.table_name, t.n AS rows, (SELECT count(*) FROM information_schema.columns c WHERE c.table_name = t.table_name) AS columns
FROM (
    SELECT 'partner_order_report' AS table_name, (SELECT count(*) FROM partner_order_report) AS n
    UNION ALL SELECT 'partner_order_payments', (SELECT count(*) FROM partner_order_payments)
    UNION ALL SELECT 'locations', (SELECT count(*) FROM locations)
    UNION ALL SELECT 'bonus_logs', (SELECT count(*) FROM bonus_logs)
    UNION ALL SELECT 'customers', (SELECT count(*) FROM customers)
    UNION ALL SELECT 'profiles', (SELECT count(*) FROM profiles)
) t
