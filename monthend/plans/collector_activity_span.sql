-- First and last payment and active days per collector name, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, created_at, created_by_name FROM partner_order_payments
           WHERE created_at IS NOT NULL AND created_by_name IS NOT NULL)
SELECT created_by_name, count(*) AS payments, min(created_at) AS first_payment, max(created_at) AS last_payment,
       count(DISTINCT CAST(created_at AS DATE)) AS active_days
FROM p GROUP BY created_by_name
