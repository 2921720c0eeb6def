-- Distinct dated payments per month and method bucket, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, created_at, lower(method) AS m, amount FROM partner_order_payments WHERE created_at IS NOT NULL)
SELECT strftime(created_at, '%Y-%m') AS period,
       CASE WHEN m = 'cash on delivery' THEN 'COD' WHEN m = 'bkash' THEN 'bKash'
            WHEN m IN ('cbl', 'cheque', 'partner_wallet', 'ssl', 'transfer') THEN 'Online'
            WHEN m IN ('bonus', 'wallet') THEN 'Platform_Credit' WHEN m = 'platformpay' THEN 'PlatformPay'
            ELSE 'Other' END AS bucket,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM p GROUP BY ALL
