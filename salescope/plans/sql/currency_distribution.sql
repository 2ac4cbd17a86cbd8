-- Currency with only spaces trimmed from both ends.
SELECT trim(currency, ' ') AS currency_clean,
       count(*) AS transaction_count,
       cast(sum(sales_amount) AS decimal(28,2)) AS total_amount,
       cast(avg(sales_amount) AS double) AS avg_amount,
       min(sales_amount) AS min_amount,
       max(sales_amount) AS max_amount
FROM txn_raw GROUP BY 1 ORDER BY 2 DESC
