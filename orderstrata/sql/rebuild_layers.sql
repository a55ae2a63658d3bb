-- Gold over the first valid row of each order id in Bronze.
WITH valid AS (
  SELECT *, CAST(try_strptime(nullif(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                   '^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1), ''), '%Y-%m-%d') AS DATE) AS day
  FROM bronze_orders
  WHERE trim(order_id) <> '' AND coalesce(quantity, 1) > 0 AND coalesce(unit_price, 1) > 0 AND day IS NOT NULL
), silver AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp, source_file, line_no) = 1
)
SELECT day AS order_date, string_agg(order_id, ', ' ORDER BY order_id) AS order_ids, count(*) AS total_orders_per_day,
       CAST(coalesce(sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity), 0) AS DOUBLE) AS total_revenue_per_day
FROM silver GROUP BY day
