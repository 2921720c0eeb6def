-- Every partner order flagged when the served finance report may include it, in DuckDB SQL.
SELECT id, strftime(closed_date, '%Y-%m') AS closed_month,
       coalesce(closed_date IS NOT NULL
           AND master_category_id IN (1, 2, 3, 4, 5, 6, 8, 73, 84, 91, 183, 186, 221, 224, 225, 226, 235, 236, 237,
                                      240, 334, 365, 416, 505, 537, 544, 596, 599, 619, 621, 624, 635, 695, 818, 868,
                                      873, 887, 918, 940, 962, 978, 1009, 1010)
           AND order_media IS NOT NULL AND lower(order_media) NOT IN ('b2b', 'bondhu'), false) AS eligible
FROM partner_order_report
