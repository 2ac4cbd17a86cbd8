-- Months of 2020 against the previous month of 2020 present.
WITH m AS (
  SELECT cast(month(order_date) AS integer) AS month, monthname(order_date) AS month_name,
         cast(sum(sales_amount) AS decimal(28,2)) AS revenue
  FROM txn_raw WHERE year(order_date) = 2020 GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS previous_revenue FROM m)
SELECT 2020 AS year, month, month_name, revenue, previous_revenue,
       cast(revenue - previous_revenue AS decimal(29,2)) AS revenue_change,
       CASE WHEN previous_revenue = 0 THEN NULL ELSE cast(revenue - previous_revenue AS double) / cast(previous_revenue AS double) * 100 END AS change_pct
FROM l ORDER BY month
