-- Lines per missing field, and lines that miss none.
SELECT 'accepted' AS reason, count(*) AS n_rows FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL
UNION ALL SELECT 'null_order_id', count(*) FROM purchases WHERE order_id IS NULL
UNION ALL SELECT 'null_contact_id', count(*) FROM purchases WHERE contact_id IS NULL
UNION ALL SELECT 'null_purchase_date', count(*) FROM purchases WHERE purchase_date IS NULL
UNION ALL SELECT 'null_product_id', count(*) FROM purchases WHERE product_id IS NULL
UNION ALL SELECT 'null_quantity', count(*) FROM purchases WHERE quantity IS NULL
UNION ALL SELECT 'null_sales_amount', count(*) FROM purchases WHERE sales_amount IS NULL
