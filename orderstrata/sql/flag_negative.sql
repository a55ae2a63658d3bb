-- One issue per negative quantity or unit price.
SELECT order_id, CAST(1 AS BIGINT) AS Occurrences, source_file, product, order_date, line_no,
       'Quality Alert: Negative value detected in quantity' AS Reason
FROM bronze_orders WHERE quantity < 0
UNION ALL
SELECT order_id, CAST(1 AS BIGINT), source_file, product, order_date, line_no,
       'Quality Alert: Negative value detected in unit_price'
FROM bronze_orders WHERE unit_price < 0
