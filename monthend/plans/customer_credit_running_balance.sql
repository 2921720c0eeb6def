-- Every dated entry with its user's running credit balance, in DuckDB SQL.
WITH e AS (SELECT DISTINCT id, user_id, created_at, type, amount FROM bonus_logs WHERE created_at IS NOT NULL)
SELECT id, user_id, created_at, type, amount,
       CAST(sum(CASE WHEN lower(type) = 'credit' THEN coalesce(amount, 0) WHEN lower(type) = 'debit' THEN -coalesce(amount, 0) ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance
FROM e
