-- Sales, lines and orders of each day over all valid lines.
SELECT purchase_date, sum(sales_amount)::DECIMAL(28,2) AS total_sales, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
FROM purchases
WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL
GROUP BY 1
