WITH p AS (
  SELECT customer_code, max(order_date) AS last_purchase, count(order_date) AS dated,
         count(*) FILTER (WHERE year(order_date) = 2019) AS prior_rows,
         count(*) FILTER (WHERE year(order_date) = 2020) AS current_rows,
         cast(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2019), 0) AS decimal(28,2)) AS revenue_prior,
         cast(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2020), 0) AS decimal(28,2)) AS revenue_current,
         cast(sum(sales_amount) AS decimal(28,2)) AS lifetime_revenue
  FROM txn_raw GROUP BY 1)
-- Known customers active in 2019 and silent in 2020.
SELECT p.customer_code, c.customer_name, last_purchase,
       cast(DATE '2020-06-30' - last_purchase AS integer) AS days_since_last,
       revenue_prior, revenue_current, lifetime_revenue,
       cast(revenue_prior - revenue_current AS decimal(29,2)) AS revenue_lost,
       'Churned in 2020' AS churn_status
FROM p JOIN customer_master c ON c.customer_code = p.customer_code
WHERE prior_rows > 0 AND current_rows = 0
