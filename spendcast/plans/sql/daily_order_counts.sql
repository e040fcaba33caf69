-- Distinct orders per day.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL)
SELECT purchase_date, count(DISTINCT order_id)::BIGINT AS n_orders FROM valid GROUP BY 1
