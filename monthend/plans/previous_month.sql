-- For every payment date, the first day and month of the calendar month before it, in DuckDB SQL.
SELECT id, created_at,
       CAST(date_trunc('month', CAST(created_at AS DATE) - INTERVAL 1 MONTH) AS DATE) AS previous_month_start,
       strftime(date_trunc('month', CAST(created_at AS DATE) - INTERVAL 1 MONTH), '%Y-%m') AS previous_month
FROM partner_order_payments
