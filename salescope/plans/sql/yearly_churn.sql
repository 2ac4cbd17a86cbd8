-- Customers lost between consecutive years; NULL is one customer.
WITH a AS (SELECT DISTINCT customer_code, year(order_date) AS y FROM txn_raw WHERE order_date IS NOT NULL),
span AS (SELECT min(y) AS lo, max(y) AS hi FROM a),
yrs AS (SELECT unnest(range(lo, hi)) AS y FROM span),
c AS (
  SELECT yrs.y,
         (SELECT count(*) FROM a WHERE a.y = yrs.y) AS customers_year,
         (SELECT count(*) FROM a WHERE a.y = yrs.y + 1) AS customers_next,
         (SELECT count(*) FROM a WHERE a.y = yrs.y AND NOT EXISTS (
             SELECT 1 FROM a b WHERE b.y = yrs.y + 1 AND b.customer_code IS NOT DISTINCT FROM a.customer_code)) AS churned
  FROM yrs)
SELECT cast(y AS varchar) || '-' || cast(y + 1 AS varchar) AS period, customers_year, customers_next, churned,
       CASE WHEN (customers_year) = 0 THEN NULL ELSE (CASE WHEN ((churned) < 0) <> ((customers_year) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(churned) * 100 AS hugeint) * 10000 + cast(abs(customers_year) * 100 AS hugeint)) // (2 * cast(abs(customers_year) * 100 AS hugeint))) / 100.0 END AS churn_pct
FROM c ORDER BY y
