-- Latest record per order id among rows with a readable order time.
WITH t AS (
  SELECT *, CASE
      WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
        THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
        THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')
    END AS order_time
  FROM bronze_orders
), r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC, ingestion_timestamp DESC,
                                source_file DESC, line_no DESC) AS rn
  FROM t WHERE order_time IS NOT NULL
)
SELECT order_id, order_time, order_date, customer_id, product, unit_price, quantity, discount_code,
       ingestion_timestamp, source_file, line_no
FROM r WHERE rn = 1
