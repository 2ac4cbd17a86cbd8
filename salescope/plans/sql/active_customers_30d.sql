-- Customers and revenue dated on or after 2020-06-30 minus 30 days.
SELECT 'Active Customers - Last 30 Days' AS metric, count(DISTINCT customer_code) AS active_customers,
       cast(sum(sales_amount) AS decimal(28,2)) AS revenue
FROM txn_raw WHERE order_date >= DATE '2020-06-30' - INTERVAL 30 DAY
