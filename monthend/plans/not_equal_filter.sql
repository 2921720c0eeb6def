-- Orders whose service category is not 562 (NULL does not pass), in DuckDB SQL.
SELECT id, service_category_id FROM partner_order_report WHERE service_category_id <> 562
