-- Row count per stored layer.
WITH c AS (
  SELECT 'bronze' AS layer, count(*) AS rows FROM bronze_orders
  UNION ALL SELECT 'validated', count(*) FROM bronze_orders
  UNION ALL SELECT 'quarantine', count(*) FROM quarantine_orders
  UNION ALL SELECT 'silver', count(*) FROM silver_orders
  UNION ALL SELECT 'gold', count(*) FROM gold_daily
)
SELECT layer, 'row_count' AS check_name, rows, CASE WHEN rows = 0 THEN 'CRITICAL' ELSE 'PASS' END AS status FROM c
