-- Churned over previous-year customers, 0 when none.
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
  LEFT JOIN market_master mm ON mm.market_code = c.market_code),
span AS (SELECT min(year(order_date)) AS lo, max(year(order_date)) AS hi FROM txn_raw),
cal AS (SELECT unnest(generate_series(lo, hi)) AS year FROM span),
present AS (SELECT DISTINCT year, zone FROM star),
groups AS (SELECT DISTINCT g.year, g.zone FROM (SELECT year, zone FROM present UNION ALL SELECT year + 1, zone FROM present) g
           WHERE g.year IN (SELECT year FROM cal)),
active AS (SELECT year, zone, count(DISTINCT customer_code) FILTER (WHERE sales_amount > 0) AS n FROM star GROUP BY 1, 2),
prev AS (SELECT g.year, g.zone, coalesce(a.n, 0) AS customers_previous_year FROM groups g
         LEFT JOIN active a ON a.year = g.year - 1 AND a.zone IS NOT DISTINCT FROM g.zone),
cur AS (SELECT g.year, g.zone, coalesce(a.n, 0) AS customers_current_year FROM groups g
        LEFT JOIN active a ON a.year = g.year AND a.zone IS NOT DISTINCT FROM g.zone),
presence AS (SELECT DISTINCT year, zone, customer_code FROM star),
retained AS (SELECT p.year, p.zone, count(*) AS r FROM presence p JOIN presence q
             ON q.year = p.year - 1 AND q.zone IS NOT DISTINCT FROM p.zone AND q.customer_code = p.customer_code
             GROUP BY 1, 2),
churn AS (SELECT v.year, v.zone, v.customers_previous_year - coalesce(r.r, 0) AS churned_customers, v.customers_previous_year
          FROM prev v LEFT JOIN retained r ON r.year = v.year AND r.zone IS NOT DISTINCT FROM v.zone)
SELECT cast(year AS integer) AS year, zone, coalesce(cast(churned_customers AS double) / nullif(customers_previous_year, 0), 0) AS churn_rate FROM churn
