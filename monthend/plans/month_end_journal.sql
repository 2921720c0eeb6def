-- Debits and credits per month and account, in DuckDB SQL.
WITH share AS (
    WITH o AS (
        SELECT id, service_id, sp_cost, service_category_id, order_code, closed_date,
               CAST(round(gmv * 100) AS HUGEINT) AS g,
               sp_cost_service + sp_cost_additional + sp_cost_delivery + discount_partner AS base
        FROM partner_order_report
    ),
    r AS (
        SELECT *, CASE
            WHEN service_id LIKE '%2392%' AND sp_cost <> 0 THEN 1
            WHEN service_id LIKE '%3446%' AND sp_cost <> 0 THEN 2
            WHEN service_id LIKE '%2392%' THEN 3
            WHEN service_id LIKE '%3446%' THEN 4
            WHEN service_category_id <> 562 THEN 5
            WHEN lower(order_code) = 'd-443541-154790' THEN 6
            WHEN closed_date BETWEEN TIMESTAMP '2020-01-15 00:00:00' AND TIMESTAMP '2021-02-01 00:00:00' THEN 7
            ELSE 8 END AS share_rule
        FROM o
    )
    SELECT id, CAST(share_rule AS INTEGER) AS share_rule,
        CAST(CASE share_rule
            WHEN 3 THEN CAST(sign(g) * ((abs(g) * 6200 * 2 + 8700) // 17400) AS DECIMAL(20,0)) * 0.01
            WHEN 4 THEN CAST(sign(g) * ((abs(g) * 6800 * 2 + 10250) // 20500) AS DECIMAL(20,0)) * 0.01
            WHEN 6 THEN 0
            WHEN 7 THEN CAST(sign(g) * ((abs(g) * 31900 * 2 + 36900) // 73800) AS DECIMAL(20,0)) * 0.01
            ELSE base END AS DECIMAL(18,2)) AS SP_Share
    FROM r
),
orders AS (
    SELECT strftime(closed_date, '%Y-%m') AS period, coalesce(billed_amount, 0) AS billed, coalesce(SP_Share, 0) AS share
    FROM partner_order_report JOIN share USING (id) WHERE closed_date IS NOT NULL
),
payments AS (
    SELECT DISTINCT id, strftime(created_at, '%Y-%m') AS period, lower(method) AS m, coalesce(amount, 0) AS amount
    FROM partner_order_payments WHERE created_at IS NOT NULL
),
credit AS (
    SELECT DISTINCT id, strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') AS period, coalesce(amount, 0) AS amount
    FROM bonus_logs WHERE created_at IS NOT NULL AND lower(type) = 'credit'
),
postings AS (
    SELECT period, 'Receivables' AS account, billed AS debit, 0 AS credit FROM orders
    UNION ALL SELECT period, 'Partner_Payable', 0, share FROM orders
    UNION ALL SELECT period, 'Income', 0, billed - share FROM orders
    UNION ALL SELECT period,
        CASE WHEN m = 'cash on delivery' THEN 'COD' WHEN m = 'bkash' THEN 'bKash'
             WHEN m IN ('cbl', 'cheque', 'partner_wallet', 'ssl', 'transfer') THEN 'Online'
             WHEN m IN ('bonus', 'wallet') THEN 'Platform_Credit' WHEN m = 'platformpay' THEN 'PlatformPay'
             ELSE 'Other' END, amount, 0 FROM payments
    UNION ALL SELECT period, 'Receivables', 0, amount FROM payments
    UNION ALL SELECT period, 'Promotion', amount, 0 FROM credit
    UNION ALL SELECT period, 'Platform_Credit', 0, amount FROM credit
)
SELECT period, account, CAST(sum(debit) AS DECIMAL(28,2)) AS debit, CAST(sum(credit) AS DECIMAL(28,2)) AS credit
FROM postings GROUP BY ALL
