-- Blank and repeated keys, and blank labels, per master table.
SELECT 'customer_master' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_code IS NULL OR customer_code = '') AS blank_keys,
       (SELECT count(*) FROM (SELECT customer_code FROM customer_master
         WHERE customer_code <> '' GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE customer_name IS NULL OR trim(customer_name, ' ') = '') AS blank_attributes
FROM customer_master
UNION ALL
SELECT 'product_master', count(*),
       count(*) FILTER (WHERE product_code IS NULL OR product_code = ''),
       (SELECT count(*) FROM (SELECT product_code FROM product_master
         WHERE product_code <> '' GROUP BY 1 HAVING count(*) > 1)),
       count(*) FILTER (WHERE product_type IS NULL OR trim(product_type, ' ') = '')
FROM product_master
UNION ALL
SELECT 'market_master', count(*),
       count(*) FILTER (WHERE market_code IS NULL OR market_code = ''),
       (SELECT count(*) FROM (SELECT market_code FROM market_master
         WHERE market_code <> '' GROUP BY 1 HAVING count(*) > 1)),
       count(*) FILTER (WHERE market_name IS NULL OR trim(market_name, ' ') = '')
FROM market_master
