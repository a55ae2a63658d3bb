-- Non-positive unit prices and quantities per layer.
WITH c AS (
  SELECT 'bronze' AS layer, * FROM (SELECT count_if(unit_price <= 0) AS p, count_if(quantity <= 0) AS q FROM bronze_orders)
  UNION ALL SELECT 'validated', * FROM (SELECT count_if(unit_price <= 0), count_if(quantity <= 0) FROM bronze_orders)
  UNION ALL SELECT 'quarantine', * FROM (SELECT count_if(unit_price <= 0), count_if(quantity <= 0) FROM quarantine_orders)
  UNION ALL SELECT 'silver', * FROM (SELECT count_if(unit_price <= 0), count_if(quantity <= 0) FROM silver_orders)
)
SELECT layer, 'range_unit_price' AS check_name, CAST(p AS BIGINT) AS failed, CASE WHEN p > 0 THEN 'WARNING' ELSE 'PASS' END AS status FROM c
UNION ALL
SELECT layer, 'range_quantity', CAST(q AS BIGINT), CASE WHEN q > 0 THEN 'WARNING' ELSE 'PASS' END FROM c
