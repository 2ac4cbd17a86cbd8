-- Codes linked by equal codes or names, directly or over others, as one company.
WITH RECURSIVE norm AS (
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
sold AS (SELECT customer_code, sum(sales_amount_inr) AS inr FROM clean GROUP BY 1),
codes AS (SELECT coalesce(m.customer_code, s.customer_code) AS code, m.customer_code IS NOT NULL AS in_master, m.customer_name, coalesce(s.inr, 0) AS inr
          FROM customer_master m FULL JOIN sold s ON s.customer_code = m.customer_code),
keys AS (
  SELECT code, 'code ' || lower(trim(code, ' ' || chr(9) || chr(13) || chr(10))) AS k FROM codes WHERE trim(code, ' ' || chr(9) || chr(13) || chr(10)) <> ''
  UNION SELECT code, 'name ' || lower(trim(regexp_replace(customer_name, '[ \t\r\n]+', ' ', 'g'), ' ')) FROM codes
  WHERE trim(customer_name, ' ' || chr(9) || chr(13) || chr(10)) <> ''),
links AS (SELECT DISTINCT a.code AS a, b.code AS b FROM keys a JOIN keys b USING (k)),
reach AS (SELECT code AS a, code AS b FROM codes UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
company AS (SELECT r.a AS code, coalesce(min(r.b) FILTER (WHERE c.in_master), min(r.b)) AS company_code, sum(c.inr) AS company_inr
            FROM reach r JOIN codes c ON c.code = r.b GROUP BY r.a)
SELECT c.code AS customer_code, company_code, in_master, inr AS revenue_inr, company_inr AS company_revenue_inr FROM codes c JOIN company USING (code)
