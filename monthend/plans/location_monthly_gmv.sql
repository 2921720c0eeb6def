-- Served orders and gross value per closing month and stored location, in DuckDB SQL.
SELECT strftime(closed_date, '%Y-%m') AS period, location, count(*) AS orders, CAST(sum(gmv) AS DECIMAL(28,2)) AS gmv_total
FROM partner_order_report WHERE closed_date IS NOT NULL GROUP BY ALL
