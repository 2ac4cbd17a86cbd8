-- Every product code in the raw fact, ranked by revenue.
WITH p AS (
  SELECT product_code, count(DISTINCT customer_code) AS unique_customers,
         count(DISTINCT market_code) AS unique_markets, cast(sum(sales_qty) AS bigint) AS total_quantity,
         cast(sum(sales_amount) AS decimal(28,2)) AS total_revenue,
         avg(cast(sales_amount AS double) / sales_qty) FILTER (WHERE sales_qty <> 0) AS avg_unit_price
  FROM txn_raw GROUP BY 1)
SELECT p.product_code, d.product_type, unique_customers, unique_markets, total_quantity, total_revenue,
       avg_unit_price, cast(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS integer) AS revenue_rank
FROM p LEFT JOIN product_master d ON d.product_code = p.product_code
