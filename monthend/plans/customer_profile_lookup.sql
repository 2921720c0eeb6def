-- Every distinct ledger entry with its customer's profile, in DuckDB SQL.
WITH e AS (SELECT DISTINCT id, user_id FROM bonus_logs)
SELECT e.id, e.user_id, c.profile_id, p.name, p.mobile
FROM e LEFT JOIN customers c ON c.id = e.user_id LEFT JOIN profiles p ON p.id = c.profile_id
