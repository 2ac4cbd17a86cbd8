-- For every day, distinct customers and revenue of the 30 and 90 days before it and the day itself.
WITH days AS (SELECT cast(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS date) AS day FROM txn_raw),
sales AS (SELECT order_date, customer_code, sum(sales_amount) AS amount FROM txn_raw WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT day, count(DISTINCT customer_code) FILTER (WHERE order_date >= day - 30) AS active_customers_30d, sum(amount) FILTER (WHERE order_date >= day - 30) AS revenue_30d,
       count(DISTINCT customer_code) AS active_customers_90d, sum(amount) AS revenue_90d
FROM days LEFT JOIN sales ON order_date BETWEEN day - 90 AND day GROUP BY day
