-- Orders, mean and maximum hours from first creation to close per master category, in DuckDB SQL.
WITH o AS (SELECT master_category_id, (epoch_us(closed_date) - epoch_us(order_first_created)) / 3600000000.0 AS h
           FROM partner_order_report WHERE closed_date IS NOT NULL AND order_first_created IS NOT NULL)
SELECT master_category_id, count(*) AS orders, avg(h) AS avg_hours, max(h) AS max_hours FROM o GROUP BY 1
