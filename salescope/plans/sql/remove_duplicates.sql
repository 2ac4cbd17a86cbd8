-- One raw row per key: smallest non-empty normalised currency, its original text.
WITH r AS (SELECT *, nullif(upper(trim(currency, ' ' || chr(9) || chr(13) || chr(10))), '') AS n FROM txn_raw)
SELECT customer_code, product_code, market_code, order_date, sales_qty, sales_amount,
       CASE WHEN count(n) > 0 THEN struct_extract(min({'n': n, 'c': currency}) FILTER (WHERE n IS NOT NULL), 'c')
            WHEN count(*) > count(currency) THEN NULL
            ELSE min(currency) END AS currency
FROM r GROUP BY order_date, customer_code, product_code, market_code, sales_qty, sales_amount
