-- Every market code in the raw fact, ranked by revenue and quantity.
WITH m AS (
  SELECT market_code, count(DISTINCT customer_code) AS unique_customers, count(*) AS transaction_count,
         cast(sum(sales_qty) AS bigint) AS total_quantity, cast(sum(sales_amount) AS decimal(28,2)) AS total_revenue,
         cast(avg(sales_amount) AS double) AS avg_transaction_value
  FROM txn_raw GROUP BY 1)
SELECT m.market_code, k.market_name, k.zone, unique_customers, transaction_count, total_quantity, total_revenue,
       avg_transaction_value,
       cast(total_revenue AS double) / nullif(cast(total_quantity AS double), 0) AS avg_unit_price,
       cast(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS integer) AS revenue_rank,
       cast(rank() OVER (ORDER BY total_quantity DESC NULLS LAST) AS integer) AS quantity_rank
FROM m LEFT JOIN market_master k ON k.market_code = m.market_code
