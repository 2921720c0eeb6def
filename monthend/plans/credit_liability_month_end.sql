-- Credits, debits and outstanding credit after every ledger month, none skipped, in DuckDB SQL.
WITH e AS (SELECT DISTINCT id, lower(type) AS t, amount, created_at FROM bonus_logs WHERE created_at IS NOT NULL),
m AS (
    SELECT strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') AS period,
           coalesce(sum(CASE WHEN t = 'credit' THEN amount END), 0) AS c,
           coalesce(sum(CASE WHEN t = 'debit' THEN amount END), 0) AS d
    FROM e GROUP BY 1
),
span AS (SELECT min(CAST(period || '-01' AS DATE)) AS lo, max(CAST(period || '-01' AS DATE)) AS hi FROM m),
months AS (SELECT strftime(x, '%Y-%m') AS period FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(x)),
f AS (SELECT months.period, CAST(coalesce(m.c, 0) AS DECIMAL(28,2)) AS credits, CAST(coalesce(m.d, 0) AS DECIMAL(28,2)) AS debits
      FROM months LEFT JOIN m ON m.period = months.period)
SELECT period, credits, debits,
       CAST(sum(credits - debits) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS outstanding
FROM f
