-- Months of 2020 ordered and lagged by month name, as text.
WITH m AS (
  SELECT monthname(order_date) AS month_name, cast(sum(sales_amount) AS decimal(28,2)) AS revenue
  FROM txn_raw WHERE year(order_date) = 2020 GROUP BY 1),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month_name COLLATE C) AS previous_revenue FROM m)
SELECT month_name, revenue, previous_revenue,
       cast(revenue - previous_revenue AS decimal(29,2)) AS revenue_change,
       CASE WHEN previous_revenue = 0 THEN NULL ELSE cast(revenue - previous_revenue AS double) / cast(previous_revenue AS double) * 100 END AS change_pct
FROM l ORDER BY month_name
