-- Versions of each order: a load begins one when its record differs from that of the order's previous load.
WITH records AS (
  SELECT * FROM bronze_orders WHERE regexp_matches(order_id, '[^\s]')
  QUALIFY row_number() OVER (PARTITION BY order_id, ingestion_timestamp ORDER BY source_file DESC, line_no DESC) = 1
), marked AS (
  SELECT *, row(customer_id, product, unit_price, quantity, order_date, discount_code) AS now,
         lag(now) OVER (PARTITION BY order_id ORDER BY ingestion_timestamp) AS earlier,
         row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp) AS load_no
  FROM records
)
SELECT order_id, row_number() OVER w AS version, customer_id, product, unit_price, quantity, order_date, discount_code,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER w AS valid_to
FROM marked WHERE load_no = 1 OR now IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY order_id ORDER BY ingestion_timestamp)
