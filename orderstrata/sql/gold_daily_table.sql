-- Stored Gold rebuilt from Silver: ids, count and exact revenue per valid day.
WITH d AS (
  SELECT *, CAST(try_strptime(nullif(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                  '^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1), ''), '%Y-%m-%d') AS DATE) AS day
  FROM silver_orders
)
SELECT day AS order_date,
       coalesce(string_agg(DISTINCT order_id, ', ' ORDER BY order_id), '') AS order_ids,
       count(order_id) AS total_orders_per_day,
       CAST(coalesce(sum(CAST(unit_price AS DECIMAL(20, 2)) * CAST(quantity AS DECIMAL(20, 0))), 0) AS DOUBLE)
         AS total_revenue_per_day
FROM d WHERE day IS NOT NULL
GROUP BY day
