-- Surplus rows over distinct order ids (NULL counted as one id) per layer.
WITH c AS (
  SELECT 'bronze' AS layer, count(*) AS rows, count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS ids FROM bronze_orders
  UNION ALL SELECT 'validated', count(*), count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM bronze_orders
  UNION ALL SELECT 'quarantine', count(*), count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM quarantine_orders
  UNION ALL SELECT 'silver', count(*), count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM silver_orders
)
SELECT layer, 'duplicate_order_ids' AS check_name, CAST(rows - ids AS BIGINT) AS surplus,
       round_even((rows - ids) * 100.0 / rows, 2) AS pct,
       CASE WHEN rows - ids = 0 THEN 'PASS' WHEN layer IN ('silver', 'gold') THEN 'CRITICAL' ELSE 'WARNING' END AS status
FROM c
