-- One issue per missing order id or order date.
SELECT order_id, CAST(1 AS BIGINT) AS Occurrences, source_file, product, order_date, line_no,
       'Validation Failed: order_id is missing or null' AS Reason
FROM bronze_orders WHERE order_id IS NULL OR order_id IN ('', 'nan')
UNION ALL
SELECT order_id, CAST(1 AS BIGINT), source_file, product, order_date, line_no,
       'Validation Failed: order_date is missing or null'
FROM bronze_orders WHERE order_date IS NULL OR order_date IN ('', 'nan')
