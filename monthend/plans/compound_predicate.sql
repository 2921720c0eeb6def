-- Every order with the channel rule's two conjunctions, in DuckDB SQL.
SELECT id, order_portal, order_media,
       lower(order_portal) = 'resource-app' AND lower(order_media) = 'web' AS spro_rule,
       lower(order_portal) = 'web' AND lower(order_media) <> 'resource-app' AS web_rule
FROM partner_order_report
