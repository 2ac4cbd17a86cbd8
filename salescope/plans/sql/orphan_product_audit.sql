-- Sales whose product is blank, unknown, or has a NULL type.
WITH affected AS (
  SELECT t.* FROM txn_raw t
  WHERE NOT EXISTS (SELECT 1 FROM product_master p
                    WHERE p.product_code = t.product_code AND t.product_code <> ''
                      AND p.product_type IS NOT NULL))
SELECT 'Blank Products' AS issue,
       count(DISTINCT product_code) AS affected_products,
       count(*) AS transaction_count,
       cast(sum(sales_qty) AS bigint) AS total_quantity,
       cast(sum(sales_amount) AS decimal(28,2)) AS total_revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM affected
