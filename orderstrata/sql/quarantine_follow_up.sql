-- Quarantined orders with the first valid record that came after their last rejection.
WITH last AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS rows FROM quarantine_orders WHERE regexp_matches(order_id, '[^\s]')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, source_file DESC, line_no DESC) = 1
), valid AS (
  SELECT order_id, ingestion_timestamp AS arrived FROM bronze_orders
  WHERE coalesce(quantity, 1) > 0 AND coalesce(unit_price, 1) > 0
    AND try_strptime(nullif(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                     '^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1), ''), '%Y-%m-%d') IS NOT NULL
)
SELECT l.order_id, any_value(l.rows) AS rows, any_value(l.ingestion_timestamp) AS last_rejected,
       any_value(l.rejection_reason) AS rejection_reason, min(arrived) IS NOT NULL AS resolved, min(arrived) AS resolved_at
FROM last l LEFT JOIN valid v ON v.order_id = l.order_id AND v.arrived > l.ingestion_timestamp
GROUP BY l.order_id
