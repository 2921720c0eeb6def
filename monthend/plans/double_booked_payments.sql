-- Alike payments on one order with at most 24 hours from one to the next, in DuckDB SQL.
WITH p AS (
    SELECT DISTINCT id, partner_order_id, created_at, amount, lower(method) AS method, lower(transaction_type) AS type
    FROM partner_order_payments WHERE partner_order_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0
),
steps AS (
    SELECT *, CASE WHEN created_at <= lag(created_at) OVER alike + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
    FROM p WINDOW alike AS (PARTITION BY partner_order_id, amount, method, type ORDER BY created_at, id)
),
groups AS (
    SELECT *, sum(starts) OVER (PARTITION BY partner_order_id, amount, method, type ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS number
    FROM steps
)
SELECT first(id ORDER BY created_at, id) AS first_payment_id, partner_order_id, count(*) AS payments, min(created_at) AS first_at,
       max(created_at) AS last_at, CAST(amount * (count(*) - 1) AS DECIMAL(28,2)) AS excess
FROM groups GROUP BY partner_order_id, amount, method, type, number HAVING count(*) > 1
