-- The first half of 2020 against that of 2019, split into five causes per market.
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
bought AS (
  SELECT market_code, customer_code, product_code,
         coalesce(sum(sales_amount_inr) FILTER (WHERE year(order_date) = 2019), 0) AS r0, coalesce(sum(sales_amount_inr) FILTER (WHERE year(order_date) = 2020), 0) AS r1,
         sum(sales_qty) FILTER (WHERE year(order_date) = 2019) AS q0, sum(sales_qty) FILTER (WHERE year(order_date) = 2020) AS q1
  FROM clean WHERE sales_amount_inr IS NOT NULL AND year(order_date) IN (2019, 2020) AND month(order_date) <= 6 GROUP BY ALL),
judged AS (
  SELECT *, count(q0) OVER who > 0 AS had, count(q1) OVER who > 0 AS has FROM bought WINDOW who AS (PARTITION BY market_code, customer_code))
SELECT market_code, sum(r0) AS revenue_prior, sum(r1) AS revenue_current, sum(r1) - sum(r0) AS revenue_change,
       coalesce(-sum(r0) FILTER (WHERE NOT has), 0) AS lost_customers, coalesce(sum(r1) FILTER (WHERE NOT had), 0) AS new_customers,
       coalesce(sum(r1 - r0) FILTER (WHERE had AND has AND (q0 IS NULL OR q1 IS NULL)), 0) AS range_change,
       coalesce(sum((q1 - q0) * (cast(r0 AS double) / q0)) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS quantity_effect,
       coalesce(sum((cast(r1 AS double) / q1 - cast(r0 AS double) / q0) * q1) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS price_effect
FROM judged GROUP BY market_code
