-- Every day of the whole years the order dates span.
WITH span AS (SELECT min(year(order_date)) AS lo, max(year(order_date)) AS hi FROM txn_raw),
d AS (SELECT cast(unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY)) AS date) AS d
      FROM span WHERE lo IS NOT NULL)
SELECT d AS date, cast(year(d) AS integer) AS year, cast(month(d) AS integer) AS month, monthname(d) AS month_name FROM d
