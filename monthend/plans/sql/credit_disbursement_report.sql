-- Credit disbursement report as one Spark SQL statement, before text cleaning.
-- Views: bonus_logs, customers, profiles.  Parameter: :as_of (DATE); the report covers the
-- ledger month before as_of's month, which starts and ends at 06:00 on the 1st.
WITH e AS (
    SELECT DISTINCT *
    FROM bonus_logs
    WHERE created_at >= CAST(add_months(trunc(:as_of, 'MM'), -1) AS TIMESTAMP_NTZ) + INTERVAL 6 HOURS
      AND created_at < CAST(trunc(:as_of, 'MM') AS TIMESTAMP_NTZ) + INTERVAL 6 HOURS
)
SELECT e.*, p.name AS name, p.mobile AS mobile
FROM e
LEFT JOIN customers c ON e.user_id = c.id
LEFT JOIN profiles p ON c.profile_id = p.id
