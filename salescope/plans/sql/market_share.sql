-- Known markets' shares of 2020 revenue, accumulated within each zone.
WITH m AS (
  SELECT k.zone, k.market_name, cast(sum(t.sales_amount) AS decimal(28,2)) AS revenue
  FROM txn_raw t JOIN market_master k ON k.market_code = t.market_code
  WHERE year(t.order_date) = 2020 GROUP BY 1, 2),
s AS (SELECT *, sum(revenue) OVER () AS total,
             sum(revenue) OVER (PARTITION BY zone ORDER BY revenue DESC) AS zone_cum FROM m)
SELECT zone, market_name, revenue, CASE WHEN (total) = 0 THEN NULL ELSE (CASE WHEN ((revenue) < 0) <> ((total) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(revenue) * 100 AS hugeint) * 10000 + cast(abs(total) * 100 AS hugeint)) // (2 * cast(abs(total) * 100 AS hugeint))) / 100.0 END AS share_pct,
       CASE WHEN (total) = 0 THEN NULL ELSE (CASE WHEN ((zone_cum) < 0) <> ((total) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(zone_cum) * 100 AS hugeint) * 10000 + cast(abs(total) * 100 AS hugeint)) // (2 * cast(abs(total) * 100 AS hugeint))) / 100.0 END AS cumulative_zone_share_pct
FROM s
