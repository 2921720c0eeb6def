-- One row per payment id with its order code and extract copies, in DuckDB SQL.
WITH p AS (SELECT id, count(*) AS copies, max(partner_order_id) AS partner_order_id FROM partner_order_payments GROUP BY id)
SELECT p.id AS payment_id, o.order_code, p.copies FROM p LEFT JOIN partner_order_report o ON o.id = p.partner_order_id
