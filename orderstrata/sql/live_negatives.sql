-- Negative unit prices and quantities in Bronze and live Silver.
WITH silver AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_date
                 ORDER BY ingestion_timestamp, source_file, line_no) AS rn FROM bronze_orders) WHERE rn = 1
), c AS (
  SELECT 'bronze' AS layer, count(*) AS n, count_if(unit_price < 0) AS p, count_if(quantity < 0) AS q FROM bronze_orders
  UNION ALL SELECT 'silver', count(*), count_if(unit_price < 0), count_if(quantity < 0) FROM silver
)
SELECT layer, CAST(p AS BIGINT) AS neg_unit_price, CAST(q AS BIGINT) AS neg_quantity,
       CASE WHEN p > 0 OR q > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM c WHERE n > 0
