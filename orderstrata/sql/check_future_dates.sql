-- Valid order dates after the as-of day, per stored layer.
WITH v AS (
  SELECT 'bronze' AS layer, order_date FROM bronze_orders
  UNION ALL SELECT 'validated', order_date FROM bronze_orders
  UNION ALL SELECT 'quarantine', order_date FROM quarantine_orders
  UNION ALL SELECT 'silver', order_date FROM silver_orders
  UNION ALL SELECT 'gold', order_date FROM gold_daily
), c AS (
  SELECT layer, count_if(CAST(try_strptime(nullif(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                  '^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1), ''), '%Y-%m-%d') AS DATE) > DATE '2025-07-01') AS fut
  FROM v GROUP BY layer
)
SELECT layer, 'future_dates' AS check_name, CAST(fut AS BIGINT) AS failed,
       CASE WHEN fut > 0 THEN 'WARNING' ELSE 'PASS' END AS status FROM c
