-- Known (market, zone) groups selling under 5000 units in 2020.
SELECT k.market_name, k.zone, cast(sum(t.sales_qty) AS bigint) AS quantity,
       cast(sum(t.sales_amount) AS decimal(28,2)) AS revenue,
       count(DISTINCT t.customer_code) AS unique_customers, count(*) AS transaction_count,
       max(t.order_date) AS last_sale, 'URGENT ATTENTION' AS status
FROM txn_raw t JOIN market_master k ON k.market_code = t.market_code
WHERE year(t.order_date) = 2020
GROUP BY 1, 2 HAVING sum(t.sales_qty) < 5000
