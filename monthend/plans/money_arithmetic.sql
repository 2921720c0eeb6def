-- Every order's cost base, net revenue and fixed share ratios, in exact integer cents, in DuckDB SQL.
WITH o AS (SELECT id, sp_cost_service + sp_cost_additional + sp_cost_delivery + discount_partner AS base,
                  CAST(round(revenue * 100) AS HUGEINT) AS r, CAST(round(gmv * 100) AS HUGEINT) AS g
           FROM partner_order_report)
SELECT id, CAST(base AS DECIMAL(18,2)) AS cost_base,
       CAST(sign(r) * ((abs(r) * 2 + 105) // 210) AS DECIMAL(18,0)) AS NR,
       CAST(CAST(sign(g) * ((abs(g) * 6200 * 2 + 8700) // 17400) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS share_a,
       CAST(CAST(sign(g) * ((abs(g) * 6800 * 2 + 10250) // 20500) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS share_b,
       CAST(CAST(sign(g) * ((abs(g) * 31900 * 2 + 36900) // 73800) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS share_legacy
FROM o
