-- Pairs of products in at least 0.5% of all baskets; a basket is a customer's products of one month.
WITH norm AS (
  SELECT *, nullif(upper(trim(currency, ' ' || chr(9) || chr(13) || chr(10))), '') AS known_currency FROM txn_raw),
items AS (
  SELECT DISTINCT customer_code, date_trunc('month', order_date) AS month, product_code FROM norm
  WHERE customer_code <> '' AND product_code <> '' AND market_code <> '' AND order_date IS NOT NULL
    AND sales_qty > 0 AND sales_amount > 0 AND known_currency IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_code, month FROM items)),
single AS (SELECT product_code, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
  SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.customer_code = b.customer_code AND a.month = b.month AND a.product_code < b.product_code
  GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / total.n AS support, baskets / a.n AS confidence_a_to_b,
       baskets / b.n AS confidence_b_to_a, (baskets / a.n) / (b.n / total.n) AS lift
FROM pairs JOIN single a ON a.product_code = product_a JOIN single b ON b.product_code = product_b CROSS JOIN total
WHERE baskets >= 0.005 * total.n
