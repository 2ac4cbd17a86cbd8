-- Customers by first purchase year, active again 1-3 years later.
WITH a AS (SELECT DISTINCT customer_code, year(order_date) AS y FROM txn_raw
           WHERE customer_code IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_code, min(y) AS cohort FROM a GROUP BY 1),
o AS (SELECT f.cohort, a.y - f.cohort AS k FROM a JOIN f USING (customer_code)),
g AS (SELECT cohort, count(*) FILTER (WHERE k = 0) AS s,
             nullif(count(*) FILTER (WHERE k = 1), 0) AS a1, nullif(count(*) FILTER (WHERE k = 2), 0) AS a2,
             nullif(count(*) FILTER (WHERE k = 3), 0) AS a3 FROM o GROUP BY 1)
SELECT cast(cohort AS integer) AS cohort_year, s AS cohort_size, a1 AS active_1, a2 AS active_2, a3 AS active_3,
       CASE WHEN (s) = 0 THEN NULL ELSE (CASE WHEN ((a1) < 0) <> ((s) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(a1) * 100 AS hugeint) * 10000 + cast(abs(s) * 100 AS hugeint)) // (2 * cast(abs(s) * 100 AS hugeint))) / 100.0 END AS retention_1_pct, CASE WHEN (s) = 0 THEN NULL ELSE (CASE WHEN ((a2) < 0) <> ((s) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(a2) * 100 AS hugeint) * 10000 + cast(abs(s) * 100 AS hugeint)) // (2 * cast(abs(s) * 100 AS hugeint))) / 100.0 END AS retention_2_pct,
       CASE WHEN (s) = 0 THEN NULL ELSE (CASE WHEN ((a3) < 0) <> ((s) < 0) THEN -1 ELSE 1 END) * ((2 * cast(abs(a3) * 100 AS hugeint) * 10000 + cast(abs(s) * 100 AS hugeint)) // (2 * cast(abs(s) * 100 AS hugeint))) / 100.0 END AS retention_3_pct
FROM g ORDER BY 1
