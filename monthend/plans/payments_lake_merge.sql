-- The payments extract merged into an empty lake table: every distinct payment once, in DuckDB SQL.
SELECT DISTINCT * FROM partner_order_payments
