-- Distinct payments, gateway transactions and amount per month, gateway and status of the reply, in DuckDB SQL.
WITH p AS (
    SELECT DISTINCT id, created_at, amount,
           CASE WHEN json_valid(transaction_details) AND json_type(transaction_details) = 'OBJECT'
                THEN transaction_details END AS reply
    FROM partner_order_payments WHERE created_at IS NOT NULL AND transaction_details IS NOT NULL
)
SELECT strftime(created_at, '%Y-%m') AS period, reply ->> '$.gateway' AS gateway, reply ->> '$.status' AS status,
       count(*) AS payments, count(DISTINCT reply ->> '$.trx_id') AS transactions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total
FROM p GROUP BY ALL
