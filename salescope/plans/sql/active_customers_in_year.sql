-- Headline figures for 2020.
SELECT 'Active Customers 2020' AS metric, count(DISTINCT customer_code) AS active_customers,
       cast(sum(sales_amount) AS decimal(28,2)) AS revenue, cast(sum(sales_qty) AS bigint) AS quantity,
       cast(avg(sales_amount) AS double) AS avg_transaction_value
FROM txn_raw WHERE year(order_date) = 2020
