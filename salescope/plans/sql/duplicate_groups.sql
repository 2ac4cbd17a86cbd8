-- Business keys held by two or more raw rows (NULLs group together).
SELECT order_date, customer_code, product_code, market_code, sales_qty, sales_amount,
       count(*) AS duplicate_count
FROM txn_raw
GROUP BY order_date, customer_code, product_code, market_code, sales_qty, sales_amount
HAVING count(*) > 1
