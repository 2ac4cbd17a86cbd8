-- Six labelled figures over the raw fact; values as text.
SELECT * FROM (VALUES
  ('Total Transactions', (SELECT cast(count(*) AS varchar) FROM txn_raw)),
  ('Total Customers', (SELECT cast(count(DISTINCT customer_code) AS varchar) FROM txn_raw)),
  ('Total Products', (SELECT cast(count(DISTINCT product_code) AS varchar) FROM txn_raw)),
  ('Total Markets', (SELECT cast(count(DISTINCT market_code) AS varchar) FROM txn_raw)),
  ('Date Range - Min', (SELECT strftime(min(order_date), '%Y-%m-%d') FROM txn_raw)),
  ('Date Range - Max', (SELECT strftime(max(order_date), '%Y-%m-%d') FROM txn_raw))
) AS t(metric, value)
