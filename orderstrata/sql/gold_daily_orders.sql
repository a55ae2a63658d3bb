-- Live daily Gold over the latest record per order id.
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
)
SELECT CAST(order_time AS DATE) AS date,
       coalesce(string_agg(order_id, ', ' ORDER BY order_time DESC, order_id ASC)
                FILTER (WHERE order_id IS NOT NULL), '') AS order_ids,
       count(*) AS total_orders,
       strftime(max(order_time), '%Y-%m-%d %H:%M:%S') AS last_processed
FROM r WHERE rn = 1
GROUP BY 1
