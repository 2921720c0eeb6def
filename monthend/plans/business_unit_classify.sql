-- Business unit of every partner order's master category, in DuckDB SQL.
WITH o AS (SELECT id, master_category_id, master_category_id AS cat FROM partner_order_report)
SELECT id, master_category_id,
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
    END AS SBU
FROM o
