-- Stored Gold with canonical names, zero for missing numbers and valid days only.
WITH t AS (
  SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS tt FROM gold_daily
)
SELECT CAST(CASE WHEN regexp_matches(tt, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S')
                 WHEN regexp_matches(tt, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(tt, '%Y-%m-%d') END AS DATE) AS date,
       coalesce(total_orders_per_day, 0) AS total_orders,
       CASE WHEN total_revenue_per_day IS NULL OR isnan(total_revenue_per_day) THEN 0.0
            ELSE total_revenue_per_day END AS total_revenue
FROM t
WHERE (regexp_matches(tt, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') AND try_strptime(tt, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
   OR (regexp_matches(tt, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(tt, '%Y-%m-%d') IS NOT NULL)
