-- Payments above ten times the lower median amount of their method bucket, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, lower(method) AS m, amount FROM partner_order_payments
           WHERE created_at IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT id, amount,
             CASE WHEN m = 'cash on delivery' THEN 'COD' WHEN m = 'bkash' THEN 'bKash'
                  WHEN m IN ('cbl', 'cheque', 'partner_wallet', 'ssl', 'transfer') THEN 'Online'
                  WHEN m IN ('bonus', 'wallet') THEN 'Platform_Credit' WHEN m = 'platformpay' THEN 'PlatformPay'
                  ELSE 'Other' END AS bucket FROM p),
r AS (SELECT bucket, amount, row_number() OVER (PARTITION BY bucket ORDER BY amount) AS pos, count(*) OVER (PARTITION BY bucket) AS n FROM b),
med AS (SELECT bucket, amount AS median FROM r WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT b.id AS payment_id, b.bucket, b.amount, med.median FROM b JOIN med USING (bucket) WHERE b.amount > med.median * 10
