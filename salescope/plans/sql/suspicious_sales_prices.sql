-- Clean sales whose unit price is over five usual deviations from the product's usual price.
WITH norm AS (
  SELECT customer_code, product_code, market_code, order_date, sales_qty, sales_amount,
         nullif(upper(trim(currency, ' ' || chr(9) || chr(13) || chr(10))), '') AS currency
  FROM txn_raw),
survivor AS (
  SELECT order_date, customer_code, product_code, market_code, sales_qty, sales_amount, min(currency) AS currency FROM norm GROUP BY ALL),
valid AS (SELECT * FROM survivor WHERE coalesce(customer_code, '') <> '' AND coalesce(product_code, '') <> '' AND coalesce(market_code, '') <> '' AND order_date IS NOT NULL AND sales_qty > 0 AND sales_amount > 0 AND currency IS NOT NULL),
rates AS (SELECT DISTINCT currency, valid_from, rate FROM fx_rates),
clean AS (
  SELECT v.customer_code, v.product_code, v.market_code, v.order_date, v.sales_qty, v.sales_amount, v.currency,
         cast(round(v.sales_amount * r.rate, 2) AS decimal(18,2)) AS sales_amount_inr
  FROM valid v ASOF JOIN rates r ON v.currency = r.currency AND v.order_date >= r.valid_from),
priced AS (
  SELECT *, (2 * cast(sales_amount_inr * 100 AS hugeint) + sales_qty) // (2 * sales_qty) AS cents FROM clean),
usual AS (SELECT product_code, median(cents) AS price FROM priced GROUP BY ALL),
spread AS (SELECT product_code, any_value(price) AS price, median(abs(cents - price)) AS deviation FROM priced JOIN usual USING (product_code) GROUP BY ALL)
SELECT customer_code, p.product_code, market_code, order_date, sales_qty, sales_amount, currency, sales_amount_inr,
       cast(cents / 100 AS decimal(18,2)) AS unit_price, cast(price / 100 AS decimal(19,3)) AS usual_price,
       cast(deviation / 100 AS decimal(20,4)) AS usual_deviation
FROM priced p JOIN spread s USING (product_code)
WHERE abs(cents - price) > 5 * deviation
