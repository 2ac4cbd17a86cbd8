-- For every month-end, the clean fact of the rows loaded by then, summed per order month.
WITH months AS (SELECT cast(unnest(generate_series(date_trunc('month', least(min(order_date), cast(min(loaded_at) AS date))), max(loaded_at), INTERVAL 1 MONTH)) AS date) AS as_of_month FROM txn_raw),
valid AS (
  SELECT customer_code, product_code, market_code, order_date, sales_qty, sales_amount, cast(date_trunc('month', loaded_at) AS date) AS loaded,
         nullif(upper(trim(currency, ' ' || chr(9) || chr(13) || chr(10))), '') AS currency
  FROM txn_raw WHERE coalesce(customer_code, '') <> '' AND coalesce(product_code, '') <> '' AND coalesce(market_code, '') <> ''
    AND order_date IS NOT NULL AND sales_qty > 0 AND sales_amount > 0),
known AS (
  SELECT m.as_of_month, order_date, customer_code, product_code, market_code, sales_qty, sales_amount, min(currency) AS currency
  FROM months m JOIN valid v ON v.loaded <= m.as_of_month AND v.currency IS NOT NULL GROUP BY ALL),
rates AS (SELECT DISTINCT currency, valid_from, rate FROM fx_rates),
priced AS (
  SELECT k.as_of_month, cast(date_trunc('month', k.order_date) AS date) AS order_month, cast(round(k.sales_amount * r.rate, 2) AS decimal(18,2)) AS inr
  FROM known k ASOF LEFT JOIN rates r ON k.currency = r.currency AND k.order_date >= r.valid_from),
sums AS (SELECT order_month, as_of_month, count(*) AS n, coalesce(sum(inr), 0) AS inr FROM priced GROUP BY ALL),
grid AS (SELECT order_month, m.as_of_month FROM (SELECT DISTINCT order_month FROM sums) JOIN months m ON m.as_of_month >= order_month),
filled AS (SELECT g.order_month, g.as_of_month, coalesce(s.n, 0) AS n, coalesce(s.inr, 0) AS inr FROM grid g LEFT JOIN sums s USING (order_month, as_of_month))
SELECT order_month, as_of_month, n AS transaction_count, inr AS revenue_inr,
       cast(inr AS double) / nullif(cast(last_value(inr) OVER (PARTITION BY order_month ORDER BY as_of_month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS double), 0) AS share_of_final
FROM filled
