-- Every month holding a payment with its output label, in DuckDB SQL.
SELECT DISTINCT strftime(created_at, '%Y-%m') AS period, strftime(created_at, '%B_%Y') AS label
FROM partner_order_payments WHERE created_at IS NOT NULL
