-- Missing or blank order ids and dates in Bronze and live Silver.
WITH silver AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_date
                 ORDER BY ingestion_timestamp, source_file, line_no) AS rn FROM bronze_orders) WHERE rn = 1
), c AS (
  SELECT 'bronze' AS layer, count(*) AS n,
         count_if(order_id IS NULL OR regexp_matches(order_id, '^[\s\p{Z}\x{85}]*$')) AS a,
         count_if(order_date IS NULL OR regexp_matches(order_date, '^[\s\p{Z}\x{85}]*$')) AS b FROM bronze_orders
  UNION ALL
  SELECT 'silver', count(*),
         count_if(order_id IS NULL OR regexp_matches(order_id, '^[\s\p{Z}\x{85}]*$')),
         count_if(order_date IS NULL OR regexp_matches(order_date, '^[\s\p{Z}\x{85}]*$')) FROM silver
)
SELECT layer, CAST(a AS BIGINT) AS null_order_id, CAST(b AS BIGINT) AS null_order_date,
       CASE WHEN a > 0 OR b > 0 THEN 'CRITICAL' ELSE 'PASS' END AS status
FROM c WHERE n > 0
