-- Daily rupee revenue per market from clean on-time rows.
WITH ontime AS (SELECT * FROM txn_raw
                WHERE order_date IS NULL OR NOT (loaded_at > cast(order_date AS timestamp) + INTERVAL 30 DAY)),
norm AS (
  SELECT customer_code, product_code, market_code, order_date, sales_qty, sales_amount,
         nullif(upper(trim(currency, ' ' || chr(9) || chr(13) || chr(10))), '') AS currency
  FROM ontime),
survivor AS (
  SELECT order_date, customer_code, product_code, market_code, sales_qty, sales_amount, min(currency) AS currency FROM norm GROUP BY order_date, customer_code, product_code, market_code, sales_qty, sales_amount),
valid AS (SELECT * FROM survivor WHERE coalesce(customer_code, '') <> '' AND coalesce(product_code, '') <> '' AND coalesce(market_code, '') <> '' AND order_date IS NOT NULL AND sales_qty > 0 AND sales_amount > 0 AND currency IS NOT NULL),
rates AS (SELECT DISTINCT currency, valid_from, rate FROM fx_rates),
clean AS (
  SELECT v.customer_code, v.product_code, v.market_code, v.order_date, v.sales_qty, v.sales_amount, v.currency,
         cast(round(v.sales_amount * r.rate, 2) AS decimal(18,2)) AS sales_amount_inr
  FROM valid v ASOF LEFT JOIN rates r ON v.currency = r.currency AND v.order_date >= r.valid_from)
SELECT order_date, market_code, cast(sum(sales_amount_inr) AS decimal(28,2)) AS revenue_inr,
       cast(sum(sales_qty) AS bigint) AS sales_qty, count(*) AS transaction_count
FROM clean GROUP BY 1, 2
