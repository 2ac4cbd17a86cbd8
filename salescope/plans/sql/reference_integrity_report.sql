-- Per dimension: blank codes, and codes with no exact match in the master.
WITH f AS (
  SELECT 'customer' AS dimension, customer_code AS code, sales_amount,
         customer_code IN (SELECT customer_code FROM customer_master) AS known FROM txn_raw
  UNION ALL
  SELECT 'product', product_code, sales_amount,
         product_code IN (SELECT product_code FROM product_master) FROM txn_raw
  UNION ALL
  SELECT 'market', market_code, sales_amount,
         market_code IN (SELECT market_code FROM market_master) FROM txn_raw),
dims AS (SELECT * FROM (VALUES ('customer'), ('product'), ('market')) AS d(dimension))
SELECT d.dimension,
       count(f.dimension) FILTER (WHERE f.code IS NULL OR f.code = '') AS blank_rows,
       count(f.dimension) FILTER (WHERE f.code <> '' AND NOT f.known) AS unknown_rows,
       count(DISTINCT f.code) FILTER (WHERE f.code <> '' AND NOT f.known) AS unknown_codes,
       cast(sum(f.sales_amount) FILTER (WHERE f.code <> '' AND NOT f.known) AS decimal(28,2)) AS unknown_revenue
FROM dims d LEFT JOIN f ON f.dimension = d.dimension GROUP BY d.dimension
