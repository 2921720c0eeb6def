-- Discount cost per closing month and promo code, in DuckDB SQL.
SELECT strftime(closed_date, '%Y-%m') AS period, promo, count(*) AS orders,
       CAST(sum(discount) AS DECIMAL(28,2)) AS discount_total,
       CAST(sum(discount_partner) AS DECIMAL(28,2)) AS discount_partner_total,
       CAST(sum(discount_platform) AS DECIMAL(28,2)) AS discount_platform_total
FROM partner_order_report WHERE closed_date IS NOT NULL AND promo IS NOT NULL GROUP BY ALL
