-- Every Bronze row with the first rejection rule it breaks.
SELECT order_id, customer_id, product, unit_price, quantity, order_date, discount_code,
       ingestion_timestamp, source_file, line_no,
       CASE
         WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_order_id'
         WHEN quantity <= 0 THEN 'non_positive_quantity'
         WHEN unit_price <= 0 THEN 'non_positive_price'
         WHEN try_strptime(nullif(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                  '^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1), ''), '%Y-%m-%d') IS NULL THEN 'invalid_order_date'
       END AS rejection_reason
FROM bronze_orders
