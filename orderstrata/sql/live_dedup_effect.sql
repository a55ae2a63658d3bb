-- Rows removed by live Silver deduplication.
WITH b AS (SELECT count(*) AS b FROM bronze_orders),
     s AS (SELECT count(*) AS s FROM (SELECT DISTINCT order_id, order_date FROM bronze_orders))
SELECT 'silver' AS layer, b - s AS removed,
       CASE WHEN b = 0 THEN 0.0 ELSE round_even((b - s) * 100.0 / b, 1) END AS pct,
       s AS remaining, 'PASS' AS status
FROM b, s WHERE s > 0
