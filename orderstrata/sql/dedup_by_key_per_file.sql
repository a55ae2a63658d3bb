-- Top-most row per order id within each loaded file.
SELECT ingestion_timestamp, source_file, order_id, line_no, customer_id, product, unit_price, quantity,
       order_date, discount_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY ingestion_timestamp, source_file, order_id ORDER BY line_no) AS rn
  FROM bronze_orders
) WHERE rn = 1
