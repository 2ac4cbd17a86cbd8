-- Markets whose revenue per active customer and customer growth both beat their zone's median.
WITH norm AS (
  SELECT customer_code, product_code, market_code, order_date, sales_qty, sales_amount,
         nullif(upper(trim(currency, ' ' || chr(9) || chr(13) || chr(10))), '') AS currency
  FROM txn_raw),
survivor AS (
  SELECT order_date, customer_code, product_code, market_code, sales_qty, sales_amount, min(currency) AS currency FROM norm GROUP BY order_date, customer_code, product_code, market_code, sales_qty, sales_amount),
valid AS (SELECT * FROM survivor WHERE coalesce(customer_code, '') <> '' AND coalesce(product_code, '') <> '' AND coalesce(market_code, '') <> '' AND order_date IS NOT NULL AND sales_qty > 0 AND sales_amount > 0 AND currency IS NOT NULL),
rates AS (SELECT DISTINCT currency, valid_from, rate FROM fx_rates),
clean AS (
  SELECT v.customer_code, v.market_code, v.order_date, v.sales_amount,
         cast(round(v.sales_amount * r.rate, 2) AS decimal(18,2)) AS sales_amount_inr
  FROM valid v ASOF LEFT JOIN rates r ON v.currency = r.currency AND v.order_date >= r.valid_from),
star AS (
  SELECT c.*, mm.market_name, mm.zone, cast(year(c.order_date) AS integer) AS year
  FROM clean c JOIN market_master mm ON mm.market_code = c.market_code),
pm AS (
  SELECT year, zone, market_code, market_name,
         cast(sum(sales_amount_inr) AS decimal(28,2)) AS revenue_inr,
         count(DISTINCT CASE WHEN sales_amount > 0 THEN customer_code END) AS active_customers
  FROM star GROUP BY 1, 2, 3, 4),
f AS (
  SELECT a.*, coalesce(b.active_customers, 0) AS customers_previous_year,
         CASE WHEN a.active_customers <> 0 THEN cast(a.revenue_inr AS double) / a.active_customers END AS revenue_per_customer,
         CASE WHEN coalesce(b.active_customers, 0) <> 0
              THEN (a.active_customers - b.active_customers) / cast(b.active_customers AS double) * 100.0 END AS customer_growth_pct
  FROM pm a LEFT JOIN pm b ON b.market_code = a.market_code AND b.year = a.year - 1),
m AS (
  SELECT *, median(revenue_per_customer) OVER (PARTITION BY year, zone) AS zone_median_revenue_per_customer,
            median(customer_growth_pct) OVER (PARTITION BY year, zone) AS zone_median_customer_growth_pct
  FROM f)
SELECT year, zone, market_code, market_name, revenue_inr, active_customers, customers_previous_year,
       revenue_per_customer, customer_growth_pct, zone_median_revenue_per_customer,
       zone_median_customer_growth_pct,
       coalesce(revenue_per_customer > zone_median_revenue_per_customer, false)
         AND coalesce(customer_growth_pct > zone_median_customer_growth_pct, false) AS is_candidate
FROM m ORDER BY year, zone, market_code
