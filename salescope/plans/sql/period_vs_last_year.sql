-- 15 January to 10 March 2020 against the same days of 2019, per zone and in total.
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
sales AS (
  SELECT mm.zone, c.customer_code, c.sales_qty, c.sales_amount_inr, c.order_date BETWEEN DATE '2020-01-15' AND DATE '2020-03-10' AS now
  FROM clean c LEFT JOIN market_master mm ON mm.market_code = c.market_code
  WHERE c.order_date BETWEEN DATE '2020-01-15' AND DATE '2020-03-10' OR c.order_date BETWEEN DATE '2019-01-15' AND DATE '2019-03-10'),
grouped AS (SELECT zone, false AS is_total, * EXCLUDE (zone) FROM sales UNION ALL SELECT NULL, true, * EXCLUDE (zone) FROM sales),
lost AS (SELECT zone, is_total, count(*) AS n FROM (SELECT zone, is_total, customer_code FROM grouped GROUP BY ALL HAVING NOT bool_or(now)) GROUP BY ALL),
sums AS (
  SELECT g.zone, g.is_total,
         coalesce(sum(sales_amount_inr) FILTER (WHERE now), 0) AS r1, coalesce(sum(sales_amount_inr) FILTER (WHERE NOT now), 0) AS r0,
         coalesce(sum(sales_qty) FILTER (WHERE now), 0) AS q1, coalesce(sum(sales_qty) FILTER (WHERE NOT now), 0) AS q0,
         count(DISTINCT customer_code) FILTER (WHERE now) AS c1, count(DISTINCT customer_code) FILTER (WHERE NOT now) AS c0
  FROM (SELECT DISTINCT zone, is_total FROM grouped UNION SELECT NULL, true) g
  LEFT JOIN grouped s ON s.zone IS NOT DISTINCT FROM g.zone AND s.is_total = g.is_total GROUP BY g.zone, g.is_total)
SELECT s.zone, s.is_total, r1 AS revenue_inr, r0 AS revenue_inr_prior, cast(r1 - r0 AS double) / nullif(cast(r0 AS double), 0) * 100 AS revenue_growth_pct,
       q1 AS sales_qty, q0 AS sales_qty_prior, c1 AS active_customers, c0 AS active_customers_prior, coalesce(l.n, 0) AS churned_customers,
       coalesce(cast(l.n AS double) / nullif(c0, 0), 0) AS churn_rate
FROM sums s LEFT JOIN lost l ON l.zone IS NOT DISTINCT FROM s.zone AND l.is_total = s.is_total
