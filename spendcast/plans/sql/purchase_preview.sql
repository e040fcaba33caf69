-- First 20 lines in a fixed order over all columns.
SELECT * FROM purchases
ORDER BY order_id ASC NULLS FIRST, contact_id ASC NULLS FIRST, purchase_date ASC NULLS FIRST,
         product_id ASC NULLS FIRST, quantity ASC NULLS FIRST, sales_amount ASC NULLS FIRST, loaded_at ASC NULLS FIRST
LIMIT 20
