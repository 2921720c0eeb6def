-- Served finance rows of every month grouped again by key, summing net revenue and partner share, in DuckDB SQL.
WITH s AS (
WITH s AS (
WITH q AS (
    SELECT * FROM partner_order_report
    WHERE closed_date IS NOT NULL
      AND master_category_id IN (1, 2, 3, 4, 5, 6, 8, 73, 84, 91, 183, 186, 221, 224, 225, 226, 235, 236, 237,
                                 240, 334, 365, 416, 505, 537, 544, 596, 599, 619, 621, 624, 635, 695, 818, 868,
                                 873, 887, 918, 940, 962, 978, 1009, 1010)
      AND order_media IS NOT NULL AND lower(order_media) NOT IN ('b2b', 'bondhu')
),
pay AS (SELECT DISTINCT id, partner_order_id, method, amount FROM partner_order_payments),
lines AS (
    SELECT q.id, q.order_unique_id, strftime(q.closed_date, '%Y-%m') AS period, lower(p.method) AS m, p.amount
    FROM q LEFT JOIN pay p ON p.partner_order_id = q.id
),
buckets AS (
    SELECT period, order_unique_id, min(id) AS member_id,
        CAST(sum(CASE WHEN m = 'cash on delivery' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS COD,
        CAST(sum(CASE WHEN m = 'bkash' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS bKash,
        CAST(sum(CASE WHEN m IN ('cbl', 'cheque', 'partner_wallet', 'ssl', 'transfer') THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS Online,
        CAST(sum(CASE WHEN m IN ('bonus', 'wallet') THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS Platform_Credit,
        CAST(sum(CASE WHEN m = 'platformpay' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS PlatformPay
    FROM lines GROUP BY period, order_unique_id
),
r AS (
    SELECT q.*, b.COD, b.bKash, b.Online, b.Platform_Credit, b.PlatformPay,
        CAST(round(revenue * 100) AS HUGEINT) AS rev_c,
        CAST(round(gmv * 100) AS HUGEINT) AS gmv_c,
        sp_cost_service + sp_cost_additional + sp_cost_delivery + discount_partner AS base
    FROM q JOIN buckets b ON q.id = b.member_id
)
SELECT
    order_unique_id,
    regexp_replace(order_code, '[\x00-\x1F]', '', 'g') AS order_code,
    CASE
        WHEN master_category_id IN (714, 818) THEN 'AC Care'
        WHEN master_category_id IN (1, 2, 73, 84, 91, 225, 240, 624) THEN 'Appliance Solution'
        WHEN master_category_id = 3 THEN 'Shifting Solution'
        WHEN master_category_id IN (4, 5, 6, 221, 224, 235, 236, 365, 505, 596, 599, 621, 635, 786, 790) THEN 'Vehicle Solution'
        WHEN master_category_id IN (183, 334, 544, 695) THEN 'Glow by Platform'
        WHEN master_category_id IN (8, 186, 237, 940) THEN 'Cleaning Solution'
        WHEN master_category_id IN (226, 416, 537, 619) THEN 'Renovation Solution'
        WHEN master_category_id IN (185, 266) THEN 'sCatering'
        WHEN master_category_id IN (184, 662, 868) THEN 'Laundry'
        WHEN master_category_id = 887 THEN 'Platform Laundry'
        WHEN master_category_id = 703 THEN 'DigiGo'
        WHEN master_category_id = 802 THEN 'SP Shop'
        WHEN master_category_id IN (562, 873) THEN 'Platform Shop'
        WHEN master_category_id = 918 THEN 'Best Deal'
        WHEN master_category_id = 962 THEN 'Health and Care'
        WHEN master_category_id = 978 THEN 'Maid Service'
        WHEN master_category_id IN (1009, 1010) THEN 'Brand Revenue'
        ELSE 'Others'
    END AS SBU,
    regexp_replace(CASE
        WHEN lower(order_portal) = 'resource-app' AND lower(order_media) = 'web' THEN 'sPro'
        WHEN lower(order_portal) = 'web' AND lower(order_media) <> 'resource-app' THEN 'Web'
        ELSE order_media
    END, '[\x00-\x1F]', '', 'g') AS order_media,
    master_category_id,
    regexp_replace(master_category_name, '[\x00-\x1F]', '', 'g') AS master_category_name,
    regexp_replace(service_category_name, '[\x00-\x1F]', '', 'g') AS service_category_name,
    regexp_replace(services, '[\x00-\x1F]', '', 'g') AS services,
    order_first_created, schedule_date,
    regexp_replace(schedule_time, '[\x00-\x1F]', '', 'g') AS schedule_time,
    cancelled_date,
    closed_date AS served_date,
    strftime(closed_date, '%Y-%m') AS served_month_year,
    regexp_replace(customer_name, '[\x00-\x1F]', '', 'g') AS customer_name,
    resource_id,
    regexp_replace(resource_name, '[\x00-\x1F]', '', 'g') AS resource_name,
    regexp_replace(sp_name, '[\x00-\x1F]', '', 'g') AS sp_name,
    regexp_replace(sp_mobile, '[\x00-\x1F]', '', 'g') AS sp_mobile,
    regexp_replace(location, '[\x00-\x1F]', '', 'g') AS location,
    regexp_replace(promo, '[\x00-\x1F]', '', 'g') AS promo,
    gmv, discount, discount_platform, discount_partner, billed_amount,
    revenue AS GR,
    CAST(sign(rev_c) * ((abs(rev_c) * 2 + 105) // 210) AS DECIMAL(18,0)) AS NR,
    regexp_replace(status, '[\x00-\x1F]', '', 'g') AS status,
    regexp_replace(job_status, '[\x00-\x1F]', '', 'g') AS job_status,
    collection, due, collected_sp, collected_platform, service_charge_percentage,
    gmv_service, gmv_material, sp_cost, sp_cost_service,
    CAST(CASE
        WHEN service_id LIKE '%2392%' AND sp_cost <> 0 THEN base
        WHEN service_id LIKE '%3446%' AND sp_cost <> 0 THEN base
        WHEN service_id LIKE '%2392%' THEN CAST(sign(gmv_c) * ((abs(gmv_c) * 6200 * 2 + 8700) // 17400) AS DECIMAL(20,0)) * 0.01
        WHEN service_id LIKE '%3446%' THEN CAST(sign(gmv_c) * ((abs(gmv_c) * 6800 * 2 + 10250) // 20500) AS DECIMAL(20,0)) * 0.01
        WHEN service_category_id <> 562 THEN base
        WHEN lower(order_code) = 'd-443541-154790' THEN 0
        WHEN closed_date BETWEEN TIMESTAMP '2020-01-15 00:00:00' AND TIMESTAMP '2021-02-01 00:00:00'
            THEN CAST(sign(gmv_c) * ((abs(gmv_c) * 31900 * 2 + 36900) // 73800) AS DECIMAL(20,0)) * 0.01
        ELSE base
    END AS DECIMAL(18,2)) AS SP_Share,
    COD, bKash, Online, Platform_Credit, PlatformPay,
    sp_id,
    strftime(closed_date, '%Y-%m') AS period
FROM r
)
SELECT order_unique_id, order_code, SBU, order_media, master_category_id, master_category_name, service_category_name, services, order_first_created, schedule_date, schedule_time, cancelled_date, served_date, served_month_year, customer_name, resource_id, resource_name, sp_name, sp_mobile, location, promo, gmv, discount, discount_platform, discount_partner, billed_amount, GR, NR, status, job_status, collection, due, collected_sp, collected_platform, service_charge_percentage, gmv_service, gmv_material, sp_cost, sp_cost_service, SP_Share, COD, bKash, Online, Platform_Credit, PlatformPay, period FROM s
)
SELECT period, order_unique_id, CAST(round(sum(NR)) AS DECIMAL(28,0)) AS NR, CAST(sum(SP_Share) AS DECIMAL(28,2)) AS SP_Share,
       count(*) AS rows
FROM s GROUP BY period, order_unique_id
