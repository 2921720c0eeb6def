-- Outputs and row counts of all three reports for every month up to June 2024, in DuckDB SQL.
WITH c AS (
    SELECT 'collections' AS report, strftime(created_at, '%Y-%m') AS period, count(DISTINCT id) AS n
    FROM partner_order_payments WHERE created_at IS NOT NULL GROUP BY ALL
),
s AS (
    SELECT 'served_finance' AS report, strftime(closed_date, '%Y-%m') AS period,
           count(DISTINCT order_unique_id) + max(CASE WHEN order_unique_id IS NULL THEN 1 ELSE 0 END) AS n
    FROM partner_order_report
    WHERE closed_date IS NOT NULL AND lower(order_media) NOT IN ('b2b', 'bondhu') AND master_category_id IN (
        1, 2, 3, 4, 5, 6, 8, 73, 84, 91, 183, 186, 221, 224, 225, 226, 235, 236, 237, 240, 334, 365, 416,
        505, 537, 544, 596, 599, 619, 621, 624, 635, 695, 818, 868, 873, 887, 918, 940, 962, 978, 1009, 1010)
    GROUP BY ALL
),
l AS (
    SELECT 'credit_disbursement' AS report, strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') AS period, count(DISTINCT id) AS n
    FROM bonus_logs WHERE created_at IS NOT NULL GROUP BY ALL
),
found AS (SELECT * FROM c UNION ALL SELECT * FROM s UNION ALL SELECT * FROM l),
months AS (
    SELECT unnest(generate_series(CAST(min(period) || '-01' AS DATE), DATE '2024-06-01', INTERVAL 1 MONTH)) AS month FROM found
),
names(report, prefix) AS (
    VALUES ('collections', 'Collection_method_with_collected_by_'), ('served_finance', 'FIN_Data_'),
           ('credit_disbursement', 'Platform_Credit_Disbursement_')
)
SELECT names.report, strftime(month, '%Y-%m') AS period, prefix || strftime(month, '%B_%Y') AS output_name,
       CAST(coalesce(n, 0) AS BIGINT) AS row_count
FROM months CROSS JOIN names LEFT JOIN found ON found.report = names.report AND found.period = strftime(month, '%Y-%m')
