-- Orders, units and revenue per month and product, each order counted by its latest record.
WITH t AS (
  SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS text,
         CASE WHEN regexp_matches(text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_matches(text, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(text, '%Y-%m-%d') END AS order_time
  FROM silver_orders WHERE order_id IS NOT NULL AND order_time IS NOT NULL
), latest AS (
  SELECT *, CAST(date_trunc('month', order_time) AS DATE) AS month, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS amount
  FROM t QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC, ingestion_timestamp DESC,
                                    source_file DESC, line_no DESC) = 1
)
SELECT month, lower(regexp_replace(product, '^\s+|\s+$', '', 'g')) AS product, count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM latest GROUP BY 1, 2
