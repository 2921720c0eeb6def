-- Distinct payments taken in a later calendar month than their order closed, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, partner_order_id, created_at, amount FROM partner_order_payments WHERE created_at IS NOT NULL)
SELECT p.id AS payment_id, o.id AS order_id, strftime(o.closed_date, '%Y-%m') AS close_month,
       strftime(p.created_at, '%Y-%m') AS payment_month,
       CAST((year(p.created_at) * 12 + month(p.created_at)) - (year(o.closed_date) * 12 + month(o.closed_date)) AS INTEGER) AS months_late,
       p.amount
FROM p JOIN partner_order_report o ON o.id = p.partner_order_id
WHERE o.closed_date IS NOT NULL
  AND (year(p.created_at) * 12 + month(p.created_at)) > (year(o.closed_date) * 12 + month(o.closed_date))
