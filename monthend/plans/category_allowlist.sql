-- Orders in the served finance category list, in DuckDB SQL.
SELECT id, master_category_id FROM partner_order_report
WHERE master_category_id IN (1, 2, 3, 4, 5, 6, 8, 73, 84, 91, 183, 186, 221, 224, 225, 226, 235, 236, 237, 240, 334,
                             365, 416, 505, 537, 544, 596, 599, 619, 621, 624, 635, 695, 818, 868, 873, 887, 918, 940,
                             962, 978, 1009, 1010)
