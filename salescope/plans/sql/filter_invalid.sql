-- Raw rows passing every validation rule, with their multiplicity.
SELECT customer_code, product_code, market_code, order_date, sales_qty, sales_amount, currency
FROM txn_raw WHERE coalesce(customer_code, '') <> '' AND coalesce(product_code, '') <> '' AND coalesce(market_code, '') <> '' AND order_date IS NOT NULL AND sales_qty > 0 AND sales_amount > 0 AND nullif(trim(currency, ' ' || chr(9) || chr(13) || chr(10)), '') IS NOT NULL
