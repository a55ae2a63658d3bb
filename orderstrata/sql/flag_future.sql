-- Rows dated more than one day after the as-of time.
SELECT order_id, CAST(1 AS BIGINT) AS Occurrences, source_file, product, order_date, line_no,
       'Temporal Error: Record date is set in the future' AS Reason
FROM (
  SELECT *, CASE
      WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
        THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
        THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')
    END AS order_time
  FROM bronze_orders
) WHERE order_time > TIMESTAMP '2025-07-02 00:00:00'
