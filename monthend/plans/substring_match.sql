-- Every order with the rules' substring tests, in DuckDB SQL.
SELECT id, service_id, order_media, service_id LIKE '%2392%' AS has_service_a, service_id LIKE '%3446%' AS has_service_b,
       lower(order_media) LIKE '%bondhu%' AS referral_channel
FROM partner_order_report
