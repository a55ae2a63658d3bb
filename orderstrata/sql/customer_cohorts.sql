-- Customers by the month of their first order, and what they order in each month after it.
WITH t AS (
  SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS text,
         CASE WHEN regexp_matches(text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_matches(text, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(text, '%Y-%m-%d') END AS order_time
  FROM silver_orders WHERE order_id IS NOT NULL AND order_time IS NOT NULL
), latest AS (
  SELECT *, CAST(date_trunc('month', order_time) AS DATE) AS month, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS amount
  FROM t QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC, ingestion_timestamp DESC,
                                    source_file DESC, line_no DESC) = 1
), orders AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM latest WHERE customer_id IS NOT NULL
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY 1
)
SELECT cohort_month, datediff('month', cohort_month, month) AS month_no, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM orders JOIN sizes USING (cohort_month) GROUP BY 1, 2
