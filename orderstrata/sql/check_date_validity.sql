-- Missing or invalid order dates per stored layer.
WITH v AS (
  SELECT 'bronze' AS layer, order_date FROM bronze_orders
  UNION ALL SELECT 'validated', order_date FROM bronze_orders
  UNION ALL SELECT 'quarantine', order_date FROM quarantine_orders
  UNION ALL SELECT 'silver', order_date FROM silver_orders
  UNION ALL SELECT 'gold', order_date FROM gold_daily
), c AS (
  SELECT layer, count_if(try_strptime(nullif(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                  '^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1), ''), '%Y-%m-%d') IS NULL) AS bad
  FROM v GROUP BY layer
)
SELECT layer, 'date_validity' AS check_name, CAST(bad AS BIGINT) AS failed,
       CASE WHEN bad > 0 THEN 'CRITICAL' ELSE 'PASS' END AS status FROM c
