-- Every order flagged when it closed inside the legacy share window, both ends included, in DuckDB SQL.
SELECT id, closed_date, closed_date BETWEEN TIMESTAMP '2020-01-15 00:00:00' AND TIMESTAMP '2021-02-01 00:00:00' AS in_window
FROM partner_order_report
