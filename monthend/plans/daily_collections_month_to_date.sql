-- Daily distinct payments and amount with the running month-to-date total, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, created_at, amount FROM partner_order_payments WHERE created_at IS NOT NULL),
d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total
      FROM p GROUP BY 1)
SELECT day, payments, amount_total,
       CAST(sum(amount_total) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS DECIMAL(28,2)) AS month_to_date
FROM d
