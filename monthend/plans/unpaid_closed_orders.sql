-- Closed orders that no payment references, in DuckDB SQL.
SELECT id, order_code, closed_date, billed_amount FROM partner_order_report o
WHERE closed_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM partner_order_payments p WHERE p.partner_order_id = o.id)
