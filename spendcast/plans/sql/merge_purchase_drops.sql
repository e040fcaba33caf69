-- Order lines, and delivered lines that neither they nor an earlier file hold.
WITH data AS (SELECT file_name, line_no, received_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM purchase_drops WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''),
fields AS (SELECT * FROM data WHERE len(f) = 6 AND f[1] <> '' AND f[2] <> '' AND f[4] <> ''
  AND regexp_full_match(f[3], '\d{4}-\d\d-\d\d') AND regexp_full_match(f[5], '-?\d+') AND regexp_full_match(f[6], '-?\d+(\.\d\d?)?')),
typed AS (SELECT file_name, line_no, f[1] AS order_id, f[2] AS contact_id, TRY_CAST(f[3] AS DATE) AS purchase_date, f[4] AS product_id,
  TRY_CAST(f[5] AS INT) AS quantity, TRY_CAST(f[6] AS DECIMAL(18,2)) AS sales_amount, received_at FROM fields),
good AS (SELECT * FROM typed WHERE purchase_date IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL),
added AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount, received_at AS loaded_at FROM good g
  WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = g.order_id AND p.contact_id = g.contact_id AND p.purchase_date = g.purchase_date AND p.product_id = g.product_id AND p.quantity = g.quantity AND p.sales_amount = g.sales_amount)
  AND NOT EXISTS (SELECT 1 FROM good e WHERE e.order_id = g.order_id AND e.contact_id = g.contact_id AND e.purchase_date = g.purchase_date AND e.product_id = g.product_id AND e.quantity = g.quantity AND e.sales_amount = g.sales_amount AND (e.received_at < g.received_at OR (e.received_at = g.received_at AND e.file_name < g.file_name)))),
merged AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount, loaded_at FROM purchases UNION ALL SELECT * FROM added)
SELECT * FROM merged
