-- Customer orders with two or more partner orders and their final assignment, in DuckDB SQL.
WITH g AS (SELECT order_unique_id, count(*) AS partner_orders, min(id) AS first_id, max(id) AS last_id
           FROM partner_order_report WHERE order_unique_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT g.order_unique_id, g.partner_orders, g.first_id, g.last_id, o.status AS last_status,
       o.closed_date IS NOT NULL AS final_closed
FROM g JOIN partner_order_report o ON o.id = g.last_id
