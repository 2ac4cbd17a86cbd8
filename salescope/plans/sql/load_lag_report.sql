-- Per load day: volume and lateness against order dates.
SELECT cast(loaded_at AS date) AS load_date,
       count(*) AS rows_loaded,
       count(order_date) AS dated_rows,
       count(*) FILTER (WHERE cast(loaded_at AS date) - order_date > 7) AS late_rows,
       cast(max(cast(loaded_at AS date) - order_date) AS integer) AS max_lag_days,
       count(DISTINCT source_file) AS files
FROM txn_raw GROUP BY 1 ORDER BY 1
