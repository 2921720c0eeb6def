-- Distinct payments per order summed into the five method buckets, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, partner_order_id, lower(method) AS m, amount FROM partner_order_payments)
SELECT partner_order_id, count(*) AS payments,
    CAST(sum(CASE WHEN m = 'cash on delivery' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS COD,
    CAST(sum(CASE WHEN m = 'bkash' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS bKash,
    CAST(sum(CASE WHEN m IN ('cbl', 'cheque', 'partner_wallet', 'ssl', 'transfer') THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS Online,
    CAST(sum(CASE WHEN m IN ('bonus', 'wallet') THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS Platform_Credit,
    CAST(sum(CASE WHEN m = 'platformpay' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS PlatformPay
FROM p GROUP BY partner_order_id
