-- The month from which each customer and market sold less, by the split that explains most of its series.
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
sales AS (SELECT customer_code, market_code, date_trunc('month', order_date) AS month, sales_amount_inr AS inr FROM clean WHERE order_date >= DATE '2018-01-01' AND order_date < DATE '2020-07-01'),
coded AS (SELECT 'customer' AS level, customer_code AS code, month, inr FROM sales UNION ALL SELECT 'market', market_code, month, inr FROM sales),
months AS (SELECT cast(unnest(generate_series(DATE '2018-01-01', DATE '2020-06-01', INTERVAL 1 MONTH)) AS date) AS month),
series AS (SELECT g.level, g.code, m.month, cast(coalesce(sum(c.inr), 0) AS double) AS x FROM (SELECT DISTINCT level, code FROM coded) g CROSS JOIN months m
           LEFT JOIN coded c ON c.level = g.level AND c.code = g.code AND c.month = m.month GROUP BY ALL),
splits AS (SELECT a.level, a.code, m.month, avg(x) FILTER (WHERE a.month < m.month) AS before, avg(x) FILTER (WHERE a.month >= m.month) AS after, var_pop(x) * count(*) AS whole,
                  coalesce(var_pop(x) FILTER (WHERE a.month < m.month) * count(*) FILTER (WHERE a.month < m.month), 0) + var_pop(x) FILTER (WHERE a.month >= m.month) * count(*) FILTER (WHERE a.month >= m.month) AS apart
           FROM series a CROSS JOIN months m GROUP BY 1, 2, 3),
best AS (SELECT *, row_number() OVER (PARTITION BY level, code ORDER BY apart, month) AS n FROM splits
         WHERE month BETWEEN DATE '2018-04-01' AND DATE '2020-04-01' AND after < before - 1e-9 * before)
SELECT g.level, g.code, b.month AS decline_start, b.before AS monthly_before, b.after AS monthly_after, 1 - b.apart / b.whole AS explained_share,
       coalesce(1 - b.apart / b.whole >= 0.5, false) AS is_decline
FROM (SELECT DISTINCT level, code FROM series) g LEFT JOIN best b ON b.level = g.level AND b.code = g.code AND b.n = 1
