-- Monthly raw revenue against the previous month present, across years.
WITH m AS (
  SELECT cast(year(order_date) AS integer) AS year, cast(month(order_date) AS integer) AS month,
         monthname(order_date) AS month_name,
         count(DISTINCT customer_code) AS unique_customers, count(*) AS transaction_count,
         cast(sum(sales_qty) AS bigint) AS total_quantity,
         cast(sum(sales_amount) AS decimal(28,2)) AS total_revenue
  FROM txn_raw WHERE order_date IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT *, lag(total_revenue) OVER (ORDER BY year, month) AS previous_revenue FROM m)
SELECT year, month, month_name, unique_customers, transaction_count, total_quantity, total_revenue,
       previous_revenue, CASE WHEN previous_revenue = 0 THEN NULL ELSE cast(total_revenue - previous_revenue AS double) / cast(previous_revenue AS double) * 100 END AS growth_pct
FROM l ORDER BY year, month
