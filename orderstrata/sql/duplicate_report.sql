-- Order ids seen more than once, with their first row in arrival order.
SELECT order_id, n AS Occurrences, source_file, product, order_date,
       'Duplicate Error: Found ' || n || ' entries for this ID. ' || (n - 1) || ' will be filtered.' AS Reason
FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS n,
         row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp, source_file, line_no) AS rn
  FROM bronze_orders WHERE order_id IS NOT NULL
) WHERE rn = 1 AND n > 1
