-- Months of 2020 flagged against the previous month present; status from the unrounded %.
WITH m AS (
  SELECT cast(month(order_date) AS integer) AS month, monthname(order_date) AS month_name,
         cast(sum(sales_amount) AS decimal(28,2)) AS revenue, cast(sum(sales_qty) AS bigint) AS quantity,
         count(DISTINCT customer_code) AS active_customers
  FROM txn_raw WHERE year(order_date) = 2020 GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS previous_revenue FROM m)
SELECT month, month_name, revenue, quantity, active_customers, previous_revenue,
       cast(revenue - previous_revenue AS decimal(29,2)) AS revenue_change,
       CASE WHEN (previous_revenue) = 0 THEN NULL ELSE (CASE WHEN ((revenue - previous_revenue) < 0) <> ((previous_revenue) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(revenue - previous_revenue) * 100 AS hugeint) * 10000 + cast(abs(previous_revenue) * 100 AS hugeint)) // (2 * cast(abs(previous_revenue) * 100 AS hugeint))) / 100.0 END AS change_pct,
       CASE WHEN CASE WHEN previous_revenue = 0 THEN NULL ELSE cast(revenue - previous_revenue AS double) / cast(previous_revenue AS double) * 100 END < -10 THEN 'CRITICAL'
            WHEN CASE WHEN previous_revenue = 0 THEN NULL ELSE cast(revenue - previous_revenue AS double) / cast(previous_revenue AS double) * 100 END < 0 THEN 'DECLINE' ELSE 'GROWTH' END AS status
FROM l ORDER BY month
