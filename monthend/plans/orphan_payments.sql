-- Distinct payments naming no existing order, in DuckDB SQL.
SELECT DISTINCT p.id AS payment_id, p.partner_order_id, p.created_at, p.amount, p.method
FROM partner_order_payments p
WHERE NOT EXISTS (SELECT 1 FROM partner_order_report o WHERE o.id = p.partner_order_id)
