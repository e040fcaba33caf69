-- Units, mean unit price and relative price spread per product.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), up AS (SELECT product_id, quantity, sales_amount::DOUBLE / quantity AS p FROM valid WHERE quantity > 0 AND sales_amount > 0)
SELECT product_id, sum(quantity)::BIGINT AS quantity, avg(p) AS avg_price, (max(p) - min(p)) / avg(p) AS diff_price
FROM up GROUP BY 1
