-- Known customers of 2020 ranked by revenue with shares and segments.
WITH r AS (
  SELECT t.customer_code, c.customer_name, cast(sum(t.sales_amount) AS decimal(28,2)) AS revenue
  FROM txn_raw t JOIN customer_master c ON c.customer_code = t.customer_code
  WHERE year(t.order_date) = 2020 GROUP BY 1, 2),
k AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_code) AS rank_no,
         sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST, customer_code ROWS UNBOUNDED PRECEDING) AS cum,
         sum(revenue) OVER () AS total, count(*) OVER () AS n
  FROM r)
SELECT customer_code, customer_name, revenue,
       CASE WHEN (total) = 0 THEN NULL ELSE (CASE WHEN ((revenue) < 0) <> ((total) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(revenue) * 100 AS hugeint) * 10000 + cast(abs(total) * 100 AS hugeint)) // (2 * cast(abs(total) * 100 AS hugeint))) / 100.0 END AS share_pct,
       CASE WHEN (total) = 0 THEN NULL ELSE (CASE WHEN ((cum) < 0) <> ((total) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(cum) * 100 AS hugeint) * 10000 + cast(abs(total) * 100 AS hugeint)) // (2 * cast(abs(total) * 100 AS hugeint))) / 100.0 END AS cumulative_share_pct,
       cast(rank_no AS integer) AS rank_no,
       CASE WHEN rank_no <= ceil(n / 5) THEN 'Top 20% Customers'
            WHEN rank_no <= ceil(n / 2) THEN 'Middle 30% Customers'
            ELSE 'Bottom 50% Customers' END AS customer_segment
FROM k
