-- Per loaded file, the ids that any earlier file holds as well.
WITH held AS (SELECT DISTINCT ingestion_timestamp, source_file, order_id FROM bronze_orders WHERE order_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp, source_file) > 1 AS resent FROM held
), ids AS (
  SELECT ingestion_timestamp, source_file, count(*) AS order_ids, count(*) FILTER (resent) AS resent_ids FROM ranked GROUP BY ALL
), files AS (
  SELECT ingestion_timestamp, source_file, count(*) AS rows FROM bronze_orders GROUP BY ALL
)
SELECT ingestion_timestamp, source_file, rows, coalesce(order_ids, 0) AS order_ids, coalesce(resent_ids, 0) AS resent_ids,
       coalesce(resent_ids / order_ids, 0.0) AS resent_share
FROM files LEFT JOIN ids USING (ingestion_timestamp, source_file)
