-- Gold after every load, built anew from all rows so far, and compared with Gold after the load before.
WITH t AS (
  SELECT coalesce('id ' || order_id, 'none') AS id, ingestion_timestamp AS load,
         regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS text,
         CASE WHEN regexp_matches(text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_matches(text, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(text, '%Y-%m-%d') END AS order_time
  FROM bronze_orders
), loads AS (
  SELECT load, row_number() OVER (ORDER BY load) AS n FROM (SELECT DISTINCT ingestion_timestamp AS load FROM bronze_orders)
), gold AS (
  SELECT n, id, CAST(max(order_time) AS DATE) AS date
  FROM loads JOIN t ON t.load <= loads.load WHERE order_time IS NOT NULL GROUP BY n, id
), changes AS (
  SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.date, b.date) AS date,
         count(b.id) AS orders_before, count(a.id) AS orders_after,
         count(*) FILTER (b.id IS NULL) AS added, count(*) FILTER (a.id IS NULL) AS removed
  FROM gold a FULL JOIN gold b ON a.n = b.n + 1 AND a.id = b.id AND a.date = b.date
  GROUP BY 1, 2
)
SELECT load AS ingestion_timestamp, date, orders_before, orders_after, added, removed
FROM changes JOIN loads USING (n) WHERE added + removed > 0
