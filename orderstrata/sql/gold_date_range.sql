-- Stored Gold rows whose yyyy-MM-dd day lies between 2024-03-01 and 2024-05-31.
SELECT * FROM (
  SELECT CAST(CASE WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
              THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END AS DATE) AS order_date,
         order_ids, total_orders_per_day, total_revenue_per_day
  FROM gold_daily
) WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
