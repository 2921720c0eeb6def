-- Every order with each of its distinct payments, or one NULL payment row, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, partner_order_id, amount, method FROM partner_order_payments)
SELECT o.id AS order_id, p.id AS payment_id, p.amount, p.method
FROM partner_order_report o LEFT JOIN p ON p.partner_order_id = o.id
