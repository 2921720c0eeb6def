-- Every distinct payment with its order's id, code and close date, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, partner_order_id, amount FROM partner_order_payments)
SELECT p.id AS payment_id, p.partner_order_id, p.amount, o.id AS order_id, o.order_code, o.closed_date
FROM p LEFT JOIN partner_order_report o ON o.id = p.partner_order_id
