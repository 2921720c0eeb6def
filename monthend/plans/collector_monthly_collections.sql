-- Distinct payments, orders and amount per month and cleaned collector name, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, partner_order_id, created_at, amount, created_by_name FROM partner_order_payments
           WHERE created_at IS NOT NULL)
SELECT strftime(created_at, '%Y-%m') AS period, regexp_replace(created_by_name, '[\x00-\x1F]', '', 'g') AS collected_by,
       count(*) AS payments, count(DISTINCT partner_order_id) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM p GROUP BY ALL
