-- Each (month, division) total next to the same division's total of the month before, in DuckDB SQL.
WITH m AS (
WITH port AS (
    SELECT DISTINCT lower(name) AS n FROM locations
    WHERE id BETWEEN 120 AND 123 OR id BETWEEN 126 AND 137 OR id BETWEEN 142 AND 153
),
p AS (SELECT DISTINCT id, partner_order_id, created_at, amount FROM partner_order_payments WHERE created_at IS NOT NULL),
j AS (
    SELECT p.created_at, p.amount, o.master_category_id AS cat, o.service_category_id AS svc, lower(o.order_media) AS media,
           EXISTS (SELECT 1 FROM port WHERE port.n = lower(o.location)) AS port_city
    FROM p LEFT JOIN partner_order_report o ON o.id = p.partner_order_id
)
SELECT strftime(created_at, '%Y-%m') AS period,
    CASE
        WHEN cat = 703 THEN 'digiGO'
        WHEN media = 'b2b' THEN 'sBusiness'
        WHEN media = 'e-shop' AND cat = 802 THEN 'SP Shop'
        WHEN cat IN (184, 868) THEN 'Laundry'
        WHEN cat IN (185, 266, 829, 845, 847) THEN 'sCatering'
        WHEN cat IN (7, 9, 94, 101, 104, 123, 133, 286, 287, 288, 289, 290, 291, 296, 335, 336, 337, 344, 348,
                     353, 387, 391, 411, 433, 441, 455, 549, 581, 627, 636, 686, 802, 859, 873) THEN 'New Business'
        WHEN cat IN (317, 745) THEN 'Legal Service'
        WHEN cat = 383 THEN 'sDelivery'
        WHEN svc IN (834, 835) THEN 'Akash DTH'
        WHEN cat = 338 THEN 'sMarket'
        WHEN media LIKE '%bondhu%' THEN 'Bondhu Referral'
        WHEN cat IN (333, 387, 757, 770, 772, 774, 776, 792, 811, 833, 841) THEN 'Product Reselling'
        WHEN port_city THEN 'Chittagong'
        WHEN cat = 859 THEN 'New Projects'
        WHEN svc = 655 THEN 'Housemaid'
        WHEN cat IN (562, 873) THEN 'Platform Shop'
        WHEN cat IN (1, 2, 3, 4, 5, 6, 8, 73, 84, 91, 183, 186, 221, 224, 225, 226, 235, 236, 237, 240, 334, 365,
                     416, 505, 537, 544, 596, 599, 619, 621, 624, 635, 695, 714, 786, 790, 818) THEN 'MX Exact'
        ELSE 'Unidentified'
    END AS Divisions,
    count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM j GROUP BY ALL
)
SELECT a.period, a.Divisions, a.amount_total, b.amount_total AS prev_amount,
       CAST(a.amount_total - b.amount_total AS DECIMAL(28,2)) AS change
FROM m a LEFT JOIN m b ON b.Divisions = a.Divisions
  AND b.period = strftime(CAST(a.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
