-- Unreadable and future order times in Bronze and live Silver.
WITH silver AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_date
                 ORDER BY ingestion_timestamp, source_file, line_no) AS rn FROM bronze_orders) WHERE rn = 1
), layers AS (
  SELECT 'bronze' AS layer, order_date FROM bronze_orders UNION ALL SELECT 'silver', order_date FROM silver
), t AS (
  SELECT layer, CASE
      WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
        THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
        THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')
    END AS order_time
  FROM layers
), c AS (
  SELECT layer, count_if(order_time IS NULL) AS bad, count_if(order_time > TIMESTAMP '2025-07-02 00:00:00') AS fut
  FROM t GROUP BY layer
)
SELECT layer, 'Valid Date Format' AS check_name, CAST(bad AS BIGINT) AS failed,
       CASE WHEN bad > 0 THEN 'WARNING' ELSE 'PASS' END AS status FROM c
UNION ALL
SELECT layer, 'No Future Dates', CAST(fut AS BIGINT), CASE WHEN fut > 0 THEN 'WARNING' ELSE 'PASS' END FROM c
