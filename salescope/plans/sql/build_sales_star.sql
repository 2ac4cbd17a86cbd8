-- Clean sales with customer, product, market and calendar attributes.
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
star AS (
  SELECT c.*, cm.customer_name, pm.product_type, mm.market_name, mm.zone,
         cast(year(c.order_date) AS integer) AS year, cast(month(c.order_date) AS integer) AS month,
         monthname(c.order_date) AS month_name
  FROM clean c LEFT JOIN customer_master cm ON cm.customer_code = c.customer_code
  LEFT JOIN product_master pm ON pm.product_code = c.product_code
  LEFT JOIN market_master mm ON mm.market_code = c.market_code)
SELECT * FROM star
