-- Every raw row accounted for through cleaning.
WITH norm AS (
  SELECT customer_code, product_code, market_code, order_date, sales_qty, sales_amount,
         nullif(upper(trim(currency, ' ' || chr(9) || chr(13) || chr(10))), '') AS currency
  FROM txn_raw),
survivor AS (
  SELECT order_date, customer_code, product_code, market_code, sales_qty, sales_amount, min(currency) AS currency FROM norm GROUP BY order_date, customer_code, product_code, market_code, sales_qty, sales_amount),
valid AS (SELECT * FROM survivor WHERE coalesce(customer_code, '') <> '' AND coalesce(product_code, '') <> '' AND coalesce(market_code, '') <> '' AND order_date IS NOT NULL AND sales_qty > 0 AND sales_amount > 0 AND currency IS NOT NULL),
rates AS (SELECT DISTINCT currency, valid_from, rate FROM fx_rates),
clean AS (
  SELECT v.customer_code, v.product_code, v.market_code, v.order_date, v.sales_qty, v.sales_amount, v.currency,
         cast(round(v.sales_amount * r.rate, 2) AS decimal(18,2)) AS sales_amount_inr
  FROM valid v ASOF LEFT JOIN rates r ON v.currency = r.currency AND v.order_date >= r.valid_from),
keys AS (SELECT order_date, customer_code, product_code, market_code, sales_qty, sales_amount, count(*) AS n, min(currency) AS currency FROM norm GROUP BY order_date, customer_code, product_code, market_code, sales_qty, sales_amount),
ruled AS (
  SELECT *, CASE WHEN coalesce(customer_code, '') = '' THEN 'missing_customer'
                 WHEN coalesce(product_code, '') = '' THEN 'missing_product'
                 WHEN coalesce(market_code, '') = '' THEN 'missing_market'
                 WHEN order_date IS NULL THEN 'missing_date'
                 WHEN sales_qty IS NULL OR sales_qty <= 0 THEN 'bad_quantity'
                 WHEN sales_amount IS NULL OR sales_amount <= 0 THEN 'bad_amount'
                 WHEN currency IS NULL THEN 'missing_currency' END AS rule
  FROM keys),
stages AS (
  SELECT 0 AS o, 'raw' AS stage, (SELECT sum(n) FROM ruled) AS row_count
  UNION ALL SELECT 1, 'duplicate', (SELECT sum(n - 1) FROM ruled)
  UNION ALL SELECT 2, 'missing_customer', (SELECT count(*) FROM ruled WHERE rule = 'missing_customer')
  UNION ALL SELECT 3, 'missing_product', (SELECT count(*) FROM ruled WHERE rule = 'missing_product')
  UNION ALL SELECT 4, 'missing_market', (SELECT count(*) FROM ruled WHERE rule = 'missing_market')
  UNION ALL SELECT 5, 'missing_date', (SELECT count(*) FROM ruled WHERE rule = 'missing_date')
  UNION ALL SELECT 6, 'bad_quantity', (SELECT count(*) FROM ruled WHERE rule = 'bad_quantity')
  UNION ALL SELECT 7, 'bad_amount', (SELECT count(*) FROM ruled WHERE rule = 'bad_amount')
  UNION ALL SELECT 8, 'missing_currency', (SELECT count(*) FROM ruled WHERE rule = 'missing_currency')
  UNION ALL SELECT 9, 'clean', (SELECT count(*) FROM clean)
  UNION ALL SELECT 10, 'no_rate', (SELECT count(*) FROM clean WHERE sales_amount_inr IS NULL))
SELECT stage, cast(coalesce(row_count, 0) AS bigint) AS row_count FROM stages ORDER BY o
