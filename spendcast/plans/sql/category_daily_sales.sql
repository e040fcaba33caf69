-- Daily sales per cleaned product category.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), cat AS (SELECT product_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category FROM products)
SELECT coalesce(cat.category, 'unknown') AS category, purchase_date, sum(sales_amount) AS total_sales
FROM valid LEFT JOIN cat USING (product_id) GROUP BY 1, 2
