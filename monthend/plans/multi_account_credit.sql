-- People with credit on several customer accounts, and the credit of all but the best one, in DuckDB SQL.
WITH RECURSIVE keyed AS (
    SELECT id, 'm:' || CASE WHEN length(d) > 11 THEN right(d, 11) ELSE d END AS k
    FROM (SELECT id, regexp_replace(mobile, '[^0-9]', '', 'g') AS d FROM profiles) WHERE length(d) > 0
    UNION ALL
    SELECT id, 'e:' || e AS k
    FROM (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM profiles) WHERE e <> ''
),
hub AS (SELECT k, min(id) AS hub FROM keyed GROUP BY k),
star AS (SELECT keyed.id AS a, hub.hub AS b FROM keyed JOIN hub USING (k) WHERE keyed.id <> hub.hub),
edges AS (SELECT a, b FROM star UNION SELECT b, a FROM star),
reach(id, r) AS (
    SELECT id, id FROM profiles
    UNION
    SELECT reach.id, edges.b FROM reach JOIN edges ON reach.r = edges.a
),
cluster AS (SELECT id, min(r) AS cluster_id FROM reach GROUP BY id),
credit AS (
    SELECT user_id, coalesce(sum(amount), 0) AS credit
    FROM (SELECT DISTINCT id, user_id, amount FROM bonus_logs WHERE lower(type) = 'credit') GROUP BY user_id
)
SELECT cluster_id, count(*) AS accounts, CAST(sum(credit) AS DECIMAL(28,2)) AS credit_total,
       CAST(sum(credit) - max(credit) AS DECIMAL(28,2)) AS extra_credit
FROM customers JOIN cluster ON cluster.id = customers.profile_id JOIN credit ON credit.user_id = customers.id
GROUP BY cluster_id HAVING count(*) >= 2
