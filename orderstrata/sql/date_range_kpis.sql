-- Orders and days of live daily Gold between 2024-03-01 and 2024-05-31.
WITH t AS (
  SELECT *, CASE
      WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
        THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
        THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')
    END AS order_time
  FROM bronze_orders
), r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC, ingestion_timestamp DESC,
                                source_file DESC, line_no DESC) AS rn
  FROM t WHERE order_time IS NOT NULL
), g AS (
  SELECT CAST(order_time AS DATE) AS date, count(*) AS total_orders FROM r WHERE rn = 1 GROUP BY 1
)
SELECT CAST(coalesce(sum(total_orders) FILTER (WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'), 0) AS BIGINT)
         AS range_orders,
       count(*) FILTER (WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31') AS range_days,
       count(*) AS all_days,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31') * 100.0 / count(*) END
         AS pct_covered
FROM g
