WITH p AS (
  SELECT customer_code, max(order_date) AS last_purchase, count(order_date) AS dated,
         count(*) FILTER (WHERE year(order_date) = 2019) AS prior_rows,
         count(*) FILTER (WHERE year(order_date) = 2020) AS current_rows,
         cast(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2019), 0) AS decimal(28,2)) AS revenue_prior,
         cast(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2020), 0) AS decimal(28,2)) AS revenue_current,
         cast(sum(sales_amount) AS decimal(28,2)) AS lifetime_revenue
  FROM txn_raw GROUP BY 1)
-- Every known customer with a dated row, by activity in 2019 and 2020.
SELECT p.customer_code, c.customer_name, revenue_prior, revenue_current, last_purchase,
       cast(DATE '2020-06-30' - last_purchase AS integer) AS days_since_last,
       CASE WHEN prior_rows > 0 AND current_rows = 0 THEN 'Churned in 2020'
            WHEN prior_rows = 0 AND current_rows > 0 THEN 'Reactivated'
            WHEN prior_rows > 0 AND current_rows > 0 THEN 'Retained' ELSE 'Other' END AS churn_status
FROM p JOIN customer_master c ON c.customer_code = p.customer_code
WHERE dated > 0
