-- Customers with a kept line in December 2012.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), kept AS (SELECT * FROM valid WHERE sales_amount >= 0 OR quantity >= 0)
SELECT DISTINCT contact_id FROM kept WHERE purchase_date >= DATE '2012-12-01' AND purchase_date < DATE '2013-01-01'
