-- Growth of the last three months with data, each against the previous month with data.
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
), m AS (
  SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, count(*) AS total_orders
  FROM r WHERE rn = 1 GROUP BY 1
), p AS (
  SELECT month, total_orders, lag(total_orders) OVER (ORDER BY month) AS prev_orders FROM m
)
SELECT month, total_orders, prev_orders,
       CASE WHEN prev_orders IS NULL OR prev_orders = 0 THEN NULL
            ELSE (total_orders - prev_orders) * 100.0 / prev_orders END AS growth_pct
FROM p ORDER BY month DESC LIMIT 3
