-- One row per order_unique_id carrying its lowest-id member row, in DuckDB SQL.
WITH g AS (
    SELECT order_unique_id, count(*) AS partner_orders, min(id) AS member_id
    FROM partner_order_report GROUP BY order_unique_id
)
SELECT g.order_unique_id, g.partner_orders, g.member_id, o.order_code, o.status, o.closed_date, o.revenue
FROM g JOIN partner_order_report o ON o.id = g.member_id
