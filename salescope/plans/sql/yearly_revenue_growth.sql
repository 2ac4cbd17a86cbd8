-- Yearly raw revenue against the previous year present.
WITH y AS (
  SELECT cast(year(order_date) AS integer) AS year, cast(sum(sales_amount) AS decimal(28,2)) AS total_revenue
  FROM txn_raw WHERE order_date IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(total_revenue) OVER (ORDER BY year) AS previous_revenue FROM y)
SELECT year, total_revenue, previous_revenue,
       cast(total_revenue - previous_revenue AS decimal(29,2)) AS revenue_change,
       CASE WHEN previous_revenue = 0 THEN NULL ELSE cast(total_revenue - previous_revenue AS double) / cast(previous_revenue AS double) * 100 END AS growth_pct,
       CASE WHEN CASE WHEN previous_revenue = 0 THEN NULL ELSE cast(total_revenue - previous_revenue AS double) / cast(previous_revenue AS double) * 100 END < -20 THEN 'CRITICAL DECLINE'
            WHEN CASE WHEN previous_revenue = 0 THEN NULL ELSE cast(total_revenue - previous_revenue AS double) / cast(previous_revenue AS double) * 100 END < 0 THEN 'DECLINE' ELSE 'GROWTH' END AS status
FROM l ORDER BY year
