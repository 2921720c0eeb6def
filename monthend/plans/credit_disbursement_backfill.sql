-- Credit disbursement report of every ledger month at once, with its period, in DuckDB SQL.
WITH e AS (
    SELECT DISTINCT * FROM bonus_logs
    WHERE created_at IS NOT NULL
)
SELECT
    e.id,
    regexp_replace(e.user_type, '[\x00-\x1F]', '', 'g') AS user_type,
    e.user_id,
    regexp_replace(e.type, '[\x00-\x1F]', '', 'g') AS type,
    e.amount,
    regexp_replace(e.log, '[\x00-\x1F]', '', 'g') AS log,
    e.valid_till,
    regexp_replace(e.spent_on_type, '[\x00-\x1F]', '', 'g') AS spent_on_type,
    e.spent_on_id,
    regexp_replace(e.created_by_name, '[\x00-\x1F]', '', 'g') AS created_by_name,
    e.created_at,
    e.updated_at,
    regexp_replace(p.name, '[\x00-\x1F]', '', 'g') AS name,
    regexp_replace(p.mobile, '[\x00-\x1F]', '', 'g') AS mobile,
    strftime(e.created_at - INTERVAL 6 HOUR, '%Y-%m') AS period
FROM e
LEFT JOIN customers c ON e.user_id = c.id
LEFT JOIN profiles p ON c.profile_id = p.id
