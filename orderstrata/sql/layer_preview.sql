-- First 50 quarantined rows in arrival order, with the full row count.
SELECT CAST(rank AS INTEGER) AS rank, total_rows, order_id, source_file, line_no, order_date, rejection_reason
FROM (
  SELECT *, row_number() OVER (ORDER BY ingestion_timestamp, source_file, line_no) AS rank,
         count(*) OVER () AS total_rows
  FROM quarantine_orders
) WHERE rank <= 50
