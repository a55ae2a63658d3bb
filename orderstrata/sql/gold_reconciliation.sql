-- Stored Gold days against days counted from Silver.
WITH gold AS (
  SELECT CAST(try_strptime(left(trim(order_date), 10), '%Y-%m-%d') AS DATE) AS date, count(*) AS gold_rows,
         CAST(sum(coalesce(total_orders_per_day, 0)) AS BIGINT) AS gold_orders,
         sum(CASE WHEN total_revenue_per_day IS NULL OR isnan(total_revenue_per_day) THEN 0 ELSE total_revenue_per_day END) AS gold_revenue
  FROM gold_daily
  WHERE regexp_matches(trim(order_date), '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$') AND date IS NOT NULL GROUP BY 1
), silver AS (
  SELECT CAST(try_strptime(nullif(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                '^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1), ''), '%Y-%m-%d') AS DATE) AS date,
         count(order_id) AS silver_orders,
         CAST(coalesce(sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity), 0) AS DOUBLE) AS silver_revenue
  FROM silver_orders WHERE date IS NOT NULL GROUP BY 1
)
SELECT date, coalesce(gold_rows, 0) AS gold_rows, coalesce(gold_orders, 0) AS gold_orders,
       coalesce(silver_orders, 0) AS silver_orders, coalesce(gold_revenue, 0) AS gold_revenue,
       coalesce(silver_revenue, 0) AS silver_revenue,
       CASE WHEN gold_rows IS NULL THEN 'missing_in_gold' WHEN silver_orders IS NULL THEN 'missing_in_silver'
            WHEN gold_rows > 1 THEN 'repeated_in_gold' WHEN gold_orders <> silver_orders THEN 'orders_differ'
            WHEN round(gold_revenue, 2) <> round(silver_revenue, 2) THEN 'revenue_differs' ELSE 'match' END AS finding
FROM gold FULL JOIN silver USING (date)
