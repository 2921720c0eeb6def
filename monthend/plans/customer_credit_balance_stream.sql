-- Every ledger user's distinct entries, balance and latest entry time, in DuckDB SQL.
WITH e AS (SELECT DISTINCT id, user_id, created_at, type, amount FROM bonus_logs)
SELECT user_id, count(*) AS entries,
       CAST(sum(CASE WHEN lower(type) = 'credit' THEN coalesce(amount, 0) WHEN lower(type) = 'debit' THEN -coalesce(amount, 0) ELSE 0 END) AS DECIMAL(28,2)) AS balance,
       max(created_at) AS last_entry_at
FROM e GROUP BY user_id
