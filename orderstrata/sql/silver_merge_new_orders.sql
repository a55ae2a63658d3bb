-- First Bronze row of each order id Silver does not hold.
SELECT order_id, customer_id, product, unit_price, quantity, order_date, discount_code,
       ingestion_timestamp, source_file, line_no, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS processing_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp, source_file, line_no) AS rn
  FROM bronze_orders b
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM silver_orders s WHERE s.order_id = b.order_id)
) WHERE rn = 1
