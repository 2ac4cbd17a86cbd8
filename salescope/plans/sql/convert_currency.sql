-- Every raw row with its normalised currency and the rupee amount at the rate in force.
WITH n AS (
  SELECT customer_code, product_code, market_code, order_date, sales_qty, sales_amount,
         nullif(upper(trim(currency, ' ' || chr(9) || chr(13) || chr(10))), '') AS currency FROM txn_raw),
rates AS (SELECT DISTINCT currency, valid_from, rate FROM fx_rates)
SELECT n.customer_code, n.product_code, n.market_code, n.order_date, n.sales_qty, n.sales_amount, n.currency,
       cast(round(n.sales_amount * r.rate, 2) AS decimal(18,2)) AS sales_amount_inr
FROM n ASOF LEFT JOIN rates r ON n.currency = r.currency AND n.order_date >= r.valid_from
