-- Rows failing each basic check; NULL over no rows.
SELECT cast(sum(CASE WHEN customer_code IS NULL OR customer_code = '' THEN 1 ELSE 0 END) AS bigint) AS missing_customer,
       cast(sum(CASE WHEN product_code IS NULL OR product_code = '' THEN 1 ELSE 0 END) AS bigint) AS missing_product,
       cast(sum(CASE WHEN market_code IS NULL OR market_code = '' THEN 1 ELSE 0 END) AS bigint) AS missing_market,
       cast(sum(CASE WHEN sales_qty <= 0 THEN 1 ELSE 0 END) AS bigint) AS zero_negative_qty,
       cast(sum(CASE WHEN sales_amount <= 0 THEN 1 ELSE 0 END) AS bigint) AS zero_negative_amount,
       cast(sum(CASE WHEN currency IS NULL OR currency = '' THEN 1 ELSE 0 END) AS bigint) AS missing_currency
FROM txn_raw
