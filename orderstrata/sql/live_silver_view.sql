-- First row per raw (order_id, order_date) in arrival order.
SELECT order_id, order_date, customer_id, product, unit_price, quantity, discount_code,
       ingestion_timestamp, source_file, line_no, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS processing_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_date
                               ORDER BY ingestion_timestamp, source_file, line_no) AS rn
  FROM bronze_orders
) WHERE rn = 1
