-- Every known customer with sales, profiled as of 2020-06-30.
WITH p AS (
  SELECT t.customer_code, count(t.order_date) AS total_transactions,
         count(DISTINCT year(t.order_date)) AS active_years,
         cast(sum(t.sales_qty) AS bigint) AS total_quantity,
         cast(sum(t.sales_amount) AS decimal(28,2)) AS lifetime_revenue,
         min(t.order_date) AS first_purchase, max(t.order_date) AS last_purchase
  FROM txn_raw t GROUP BY 1)
SELECT p.customer_code, c.customer_name, total_transactions, active_years, total_quantity,
       lifetime_revenue, first_purchase, last_purchase,
       cast(DATE '2020-06-30' - last_purchase AS integer) AS days_since_last,
       CASE WHEN DATE '2020-06-30' - last_purchase <= 30 THEN 'Active - Last 30 Days'
            WHEN DATE '2020-06-30' - last_purchase <= 90 THEN 'Active - Last 90 Days'
            WHEN DATE '2020-06-30' - last_purchase <= 180 THEN 'Lapsed - 6 Months'
            WHEN DATE '2020-06-30' - last_purchase <= 365 THEN 'Lapsed - 1 Year'
            ELSE 'Churned' END AS recency_status,
       CASE WHEN lifetime_revenue > 50000000 THEN 'Platinum' WHEN lifetime_revenue > 10000000 THEN 'Gold'
            WHEN lifetime_revenue > 5000000 THEN 'Silver' WHEN lifetime_revenue > 1000000 THEN 'Bronze'
            ELSE 'Regular' END AS revenue_tier
FROM p JOIN customer_master c ON c.customer_code = p.customer_code
