-- Every partner order flagged when its location names a port-city location, in DuckDB SQL.
WITH port AS (
    SELECT DISTINCT lower(name) AS n FROM locations
    WHERE id BETWEEN 120 AND 123 OR id BETWEEN 126 AND 137 OR id BETWEEN 142 AND 153
)
SELECT id, location, coalesce(EXISTS (SELECT 1 FROM port WHERE port.n = lower(location)), false) AS port_city
FROM partner_order_report
