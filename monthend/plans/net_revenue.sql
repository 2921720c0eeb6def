-- Net revenue of every partner order (5 percent removed, half away from zero), in exact integer cents.
WITH c AS (SELECT id, revenue, CAST(round(revenue * 100) AS HUGEINT) AS cents FROM partner_order_report)
SELECT id, revenue, CAST(sign(cents) * ((abs(cents) * 2 + 105) // 210) AS DECIMAL(18,0)) AS NR FROM c
