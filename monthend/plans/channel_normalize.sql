-- Reporting channel of every partner order, in DuckDB SQL.
SELECT id, order_portal, order_media,
       CASE
           WHEN lower(order_portal) = 'resource-app' AND lower(order_media) = 'web' THEN 'sPro'
           WHEN lower(order_portal) = 'web' AND lower(order_media) <> 'resource-app' THEN 'Web'
           ELSE order_media
       END AS channel
FROM partner_order_report
