-- The ten known customers with revenue in 2019 whose revenue changed least in 2020.
WITH p AS (
  SELECT t.customer_code, c.customer_name,
         cast(sum(t.sales_amount) FILTER (WHERE year(t.order_date) = 2019) AS decimal(28,2)) AS revenue_prior,
         cast(coalesce(sum(t.sales_amount) FILTER (WHERE year(t.order_date) = 2020), 0) AS decimal(28,2)) AS revenue_current
  FROM txn_raw t JOIN customer_master c ON c.customer_code = t.customer_code GROUP BY 1, 2),
q AS (SELECT *, cast(revenue_current - revenue_prior AS decimal(29,2)) AS revenue_change FROM p WHERE revenue_prior > 0)
SELECT cast(row_number() OVER (ORDER BY revenue_change, customer_code) AS integer) AS rank_no,
       customer_code, customer_name, revenue_prior, revenue_current, revenue_change,
       CASE WHEN (revenue_prior) = 0 THEN NULL ELSE (CASE WHEN ((revenue_change) < 0) <> ((revenue_prior) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(revenue_change) * 100 AS hugeint) * 10000 + cast(abs(revenue_prior) * 100 AS hugeint)) // (2 * cast(abs(revenue_prior) * 100 AS hugeint))) / 100.0 END AS change_pct
FROM q ORDER BY revenue_change, customer_code LIMIT 10
