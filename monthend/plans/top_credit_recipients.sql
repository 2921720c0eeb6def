-- The ten users granted the most credit per ledger month, ties to the lower user id, in DuckDB SQL.
WITH e AS (SELECT DISTINCT id, user_id, amount, created_at FROM bonus_logs
           WHERE created_at IS NOT NULL AND lower(type) = 'credit' AND user_id IS NOT NULL),
t AS (SELECT strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') AS period, user_id, CAST(sum(amount) AS DECIMAL(28,2)) AS credit_total
      FROM e GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY credit_total DESC NULLS LAST, user_id) AS rnk FROM t)
SELECT period, CAST(rnk AS INTEGER) AS rank, user_id, credit_total FROM r WHERE rnk <= 10
