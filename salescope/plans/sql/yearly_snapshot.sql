-- Per order year, raw rows as given.
SELECT cast(year(order_date) AS integer) AS year,
       count(*) AS transaction_count,
       count(DISTINCT customer_code) AS unique_customers,
       count(DISTINCT product_code) AS unique_products,
       count(DISTINCT market_code) AS unique_markets,
       cast(sum(sales_qty) AS bigint) AS total_quantity,
       cast(sum(sales_amount) AS decimal(28,2)) AS total_revenue,
       cast(avg(sales_amount) AS double) AS avg_transaction_value,
       cast(sum(sales_amount) AS double) / nullif(cast(sum(sales_qty) AS double), 0) AS avg_unit_price
FROM txn_raw GROUP BY 1 ORDER BY 1
