-- Orders whose raw channel is known and neither B2B nor Bondhu, ignoring case, in DuckDB SQL.
SELECT id, order_media FROM partner_order_report WHERE lower(order_media) NOT IN ('b2b', 'bondhu')
