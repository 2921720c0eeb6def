-- Entries, credit and debit per ledger month (06:00 start) and user, in DuckDB SQL.
WITH e AS (SELECT DISTINCT id, user_id, lower(type) AS t, amount, created_at FROM bonus_logs WHERE created_at IS NOT NULL)
SELECT strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') AS period, user_id, count(*) AS entries,
       CAST(coalesce(sum(CASE WHEN t = 'credit' THEN amount END), 0) AS DECIMAL(28,2)) AS credit_total,
       CAST(coalesce(sum(CASE WHEN t = 'debit' THEN amount END), 0) AS DECIMAL(28,2)) AS debit_total
FROM e GROUP BY ALL
