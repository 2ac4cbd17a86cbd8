-- Customers and revenue per month of 2020.
SELECT cast(month(order_date) AS integer) AS month, monthname(order_date) AS month_name,
       count(DISTINCT customer_code) AS active_customers,
       cast(sum(sales_amount) AS decimal(28,2)) AS revenue, cast(sum(sales_qty) AS bigint) AS quantity,
       cast(avg(sales_amount) AS double) AS avg_transaction_value
FROM txn_raw WHERE year(order_date) = 2020 GROUP BY 1, 2 ORDER BY 1
