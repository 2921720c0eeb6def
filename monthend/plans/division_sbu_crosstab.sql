-- Partner orders per (division, business unit) pair, in DuckDB SQL.
WITH port AS (
    SELECT DISTINCT lower(name) AS n FROM locations
    WHERE id BETWEEN 120 AND 123 OR id BETWEEN 126 AND 137 OR id BETWEEN 142 AND 153
),
o AS (
    SELECT master_category_id AS cat, service_category_id AS svc, lower(order_media) AS media,
           EXISTS (SELECT 1 FROM port WHERE port.n = lower(location)) AS port_city
    FROM partner_order_report
)
SELECT CASE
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
    CASE
        WHEN cat IN (714, 818) THEN 'AC Care'
        WHEN cat IN (1, 2, 73, 84, 91, 225, 240, 624) THEN 'Appliance Solution'
        WHEN cat = 3 THEN 'Shifting Solution'
        WHEN cat IN (4, 5, 6, 221, 224, 235, 236, 365, 505, 596, 599, 621, 635, 786, 790) THEN 'Vehicle Solution'
        WHEN cat IN (183, 334, 544, 695) THEN 'Glow by Platform'
        WHEN cat IN (8, 186, 237, 940) THEN 'Cleaning Solution'
        WHEN cat IN (226, 416, 537, 619) THEN 'Renovation Solution'
        WHEN cat IN (185, 266) THEN 'sCatering'
        WHEN cat IN (184, 662, 868) THEN 'Laundry'
        WHEN cat = 887 THEN 'Platform Laundry'
        WHEN cat = 703 THEN 'DigiGo'
        WHEN cat = 802 THEN 'SP Shop'
        WHEN cat IN (562, 873) THEN 'Platform Shop'
        WHEN cat = 918 THEN 'Best Deal'
        WHEN cat = 962 THEN 'Health and Care'
        WHEN cat = 978 THEN 'Maid Service'
        WHEN cat IN (1009, 1010) THEN 'Brand Revenue'
        ELSE 'Others'
    END AS SBU,
    count(*) AS orders
FROM o GROUP BY ALL
