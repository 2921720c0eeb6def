-- Mobile keys (last 11 digits) held by two or more profiles, in DuckDB SQL.
WITH k AS (SELECT id, regexp_replace(mobile, '[^0-9]', '', 'g') AS d FROM profiles),
m AS (SELECT id, CASE WHEN length(d) > 11 THEN right(d, 11) ELSE d END AS mobile_key FROM k WHERE length(d) > 0)
SELECT mobile_key, count(DISTINCT id) AS profiles, min(id) AS first_profile_id FROM m GROUP BY 1 HAVING count(DISTINCT id) >= 2
