-- Every payment row with its order, selected and renamed as the collections report does, in DuckDB SQL.
SELECT o.order_code, p.id AS payment_id, o.sp_id, o.sp_name, o.order_first_created, o.closed_date AS order_close_date,
       p.created_at AS payment_date, p.created_by_name AS collected_by, o.payment_status, p.transaction_type, p.method, p.amount
FROM partner_order_payments p LEFT JOIN partner_order_report o ON p.partner_order_id = o.id
