-- Each order's recorded collection against the sum of its distinct payments, in DuckDB SQL.
WITH p AS (SELECT DISTINCT id, partner_order_id, amount FROM partner_order_payments),
s AS (SELECT partner_order_id, sum(amount) AS paid FROM p GROUP BY 1)
SELECT o.id, o.collection, CAST(coalesce(s.paid, 0) AS DECIMAL(28,2)) AS paid_total,
       CAST(o.collection - coalesce(s.paid, 0) AS DECIMAL(28,2)) AS difference,
       coalesce(o.collection - coalesce(s.paid, 0) = 0, false) AS matches
FROM partner_order_report o LEFT JOIN s ON s.partner_order_id = o.id
