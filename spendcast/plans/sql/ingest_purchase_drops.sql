-- Delivered lines of six well-formed fields.
WITH data AS (SELECT file_name, line_no, received_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM purchase_drops WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''),
fields AS (SELECT * FROM data WHERE len(f) = 6 AND f[1] <> '' AND f[2] <> '' AND f[4] <> ''
  AND regexp_full_match(f[3], '\d{4}-\d\d-\d\d') AND regexp_full_match(f[5], '-?\d+') AND regexp_full_match(f[6], '-?\d+(\.\d\d?)?')),
typed AS (SELECT file_name, line_no, f[1] AS order_id, f[2] AS contact_id, TRY_CAST(f[3] AS DATE) AS purchase_date, f[4] AS product_id,
  TRY_CAST(f[5] AS INT) AS quantity, TRY_CAST(f[6] AS DECIMAL(18,2)) AS sales_amount, received_at FROM fields),
good AS (SELECT * FROM typed WHERE purchase_date IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL)
SELECT * FROM good
