-- Monthly account of every partner with its carried balance, in DuckDB SQL.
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
m AS (
    SELECT sp_id, strftime(closed_date, '%Y-%m') AS period, count(*) AS orders,
           sum(coalesce(SP_Share, 0)) AS earned, sum(coalesce(collected_sp, 0)) AS held
    FROM partner_order_report JOIN share USING (id) WHERE closed_date IS NOT NULL GROUP BY ALL
)
SELECT now.sp_id, now.period, now.orders, CAST(coalesce(sum(old.earned - old.held), 0) AS DECIMAL(28,2)) AS opening,
       CAST(now.earned AS DECIMAL(28,2)) AS earned, CAST(now.held AS DECIMAL(28,2)) AS held,
       CAST(coalesce(sum(old.earned - old.held), 0) + now.earned - now.held AS DECIMAL(28,2)) AS closing
FROM m AS now LEFT JOIN m AS old ON old.sp_id IS NOT DISTINCT FROM now.sp_id AND old.period < now.period
GROUP BY now.sp_id, now.period, now.orders, now.earned, now.held
