-- Distinct ledger entries that reach no profile, with the reason, in DuckDB SQL.
WITH e AS (SELECT DISTINCT id, user_id, created_at FROM bonus_logs)
SELECT e.id, e.user_id, e.created_at, CASE WHEN c.id IS NULL THEN 'no_customer' ELSE 'no_profile' END AS reason
FROM e LEFT JOIN customers c ON c.id = e.user_id LEFT JOIN profiles p ON p.id = c.profile_id
WHERE p.id IS NULL
