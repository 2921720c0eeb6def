-- Profiles' names and mobiles with U+0000 to U+001F deleted, in DuckDB SQL.
SELECT id, regexp_replace(name, '[\x00-\x1F]', '', 'g') AS name, regexp_replace(mobile, '[\x00-\x1F]', '', 'g') AS mobile
FROM profiles
