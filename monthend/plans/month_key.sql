-- Every payment row's month, in DuckDB SQL.
SELECT id, created_at, strftime(created_at, '%Y-%m') AS month_key FROM partner_order_payments
