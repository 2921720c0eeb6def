-- Credit spent on each order by the ledger and by its credit payments, in DuckDB SQL.
WITH e AS (SELECT DISTINCT id, spent_on_id, amount FROM bonus_logs
           WHERE lower(type) = 'debit' AND lower(spent_on_type) = 'partnerorder'),
p AS (SELECT DISTINCT id, partner_order_id, amount FROM partner_order_payments WHERE lower(method) IN ('bonus', 'wallet')),
sides AS (
    SELECT spent_on_id AS order_id, amount AS l, 0 AS p FROM e
    UNION ALL
    SELECT partner_order_id, 0, amount FROM p
)
SELECT order_id, CAST(coalesce(sum(l), 0) AS DECIMAL(28,2)) AS ledger_total,
       CAST(coalesce(sum(p), 0) AS DECIMAL(28,2)) AS paid_total,
       CAST(coalesce(sum(l), 0) - coalesce(sum(p), 0) AS DECIMAL(28,2)) AS difference
FROM sides WHERE order_id IS NOT NULL GROUP BY order_id
