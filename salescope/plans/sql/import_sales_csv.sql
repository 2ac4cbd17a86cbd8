-- Accepted export lines as typed sales rows.
WITH d AS (SELECT source_file, line_no, line FROM import_lines
           WHERE line <> '' AND line <> 'customer_code,product_code,market_code,order_date,sales_qty,sales_amount,currency' AND NOT starts_with(line, '#')),
t AS (SELECT source_file, line_no,
             regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS toks,
             array_to_string(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 0), '') = ',' || line AS well_quoted
      FROM d),
v AS (SELECT source_file, line_no, well_quoted, len(toks) AS n, nullif(CASE WHEN length(toks[1]) >= 2 AND starts_with(toks[1], '"') AND ends_with(toks[1], '"') THEN replace(toks[1][2:-2], '""', '"') ELSE toks[1] END, '') AS c, nullif(CASE WHEN length(toks[2]) >= 2 AND starts_with(toks[2], '"') AND ends_with(toks[2], '"') THEN replace(toks[2][2:-2], '""', '"') ELSE toks[2] END, '') AS p, nullif(CASE WHEN length(toks[3]) >= 2 AND starts_with(toks[3], '"') AND ends_with(toks[3], '"') THEN replace(toks[3][2:-2], '""', '"') ELSE toks[3] END, '') AS m,
             nullif(CASE WHEN length(toks[4]) >= 2 AND starts_with(toks[4], '"') AND ends_with(toks[4], '"') THEN replace(toks[4][2:-2], '""', '"') ELSE toks[4] END, '') AS dt, nullif(CASE WHEN length(toks[5]) >= 2 AND starts_with(toks[5], '"') AND ends_with(toks[5], '"') THEN replace(toks[5][2:-2], '""', '"') ELSE toks[5] END, '') AS q, nullif(CASE WHEN length(toks[6]) >= 2 AND starts_with(toks[6], '"') AND ends_with(toks[6], '"') THEN replace(toks[6][2:-2], '""', '"') ELSE toks[6] END, '') AS a, nullif(CASE WHEN length(toks[7]) >= 2 AND starts_with(toks[7], '"') AND ends_with(toks[7], '"') THEN replace(toks[7][2:-2], '""', '"') ELSE toks[7] END, '') AS cur FROM t),
typed AS (SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN cast(try_strptime(dt, '%Y-%m-%d') AS date) END AS order_date,
                 CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS sales_qty,
                 CASE WHEN regexp_full_match(a, '[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(a AS DECIMAL(18,2)) END AS sales_amount
          FROM v)
SELECT source_file, line_no, c AS customer_code, p AS product_code, m AS market_code, order_date, sales_qty, sales_amount,
       cur AS currency
FROM typed
WHERE well_quoted AND n = 7 AND (dt IS NULL OR order_date IS NOT NULL) AND (q IS NULL OR sales_qty IS NOT NULL)
  AND (a IS NULL OR sales_amount IS NOT NULL)
