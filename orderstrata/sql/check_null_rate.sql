-- NULL or blank key values per stored layer against the 5% threshold.
WITH v AS (
  SELECT 'bronze' AS layer, order_id, order_date, CAST(customer_id AS VARCHAR) AS customer_id FROM bronze_orders
  UNION ALL SELECT 'validated', order_id, order_date, CAST(customer_id AS VARCHAR) FROM bronze_orders
  UNION ALL SELECT 'quarantine', order_id, order_date, CAST(customer_id AS VARCHAR) FROM quarantine_orders
  UNION ALL SELECT 'silver', order_id, order_date, CAST(customer_id AS VARCHAR) FROM silver_orders
), c AS (
  SELECT layer, count(*) AS n,
         count_if(order_id IS NULL OR trim(order_id) = '') AS a,
         count_if(order_date IS NULL OR trim(order_date) = '') AS b,
         count_if(customer_id IS NULL OR trim(customer_id) = '') AS cc
  FROM v GROUP BY layer
  UNION ALL
  SELECT 'gold', count(*), NULL, count_if(order_date IS NULL OR trim(order_date) = ''), NULL FROM gold_daily
), l AS (
  SELECT layer, 'null_check_order_id' AS check_name, a AS failed, n FROM c WHERE a IS NOT NULL
  UNION ALL SELECT layer, 'null_check_order_date', b, n FROM c
  UNION ALL SELECT layer, 'null_check_customer_id', cc, n FROM c WHERE cc IS NOT NULL
)
SELECT layer, check_name, CAST(failed AS BIGINT) AS failed,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even(failed * 100.0 / n, 2) END AS pct,
       CASE WHEN failed = 0 THEN 'PASS'
            WHEN (CASE WHEN n = 0 THEN 0.0 ELSE round_even(failed * 100.0 / n, 2) END) > 5 THEN 'CRITICAL'
            ELSE 'WARNING' END AS status
FROM l
