-- Lines and orders per band of the order total.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), o AS (SELECT order_id, sum(sales_amount) AS a FROM valid GROUP BY 1),
lb AS (SELECT v.order_id, CASE WHEN a >= 0 AND a <= 50 THEN '[0,50]' WHEN a > 50 AND a <= 100 THEN '(50,100]' WHEN a > 100 AND a <= 200 THEN '(100,200]' WHEN a > 200 AND a <= 500 THEN '(200,500]' WHEN a > 500 AND a <= 1000 THEN '(500,1000]' END AS band FROM valid v JOIN o USING (order_id))
SELECT band, count(*)::BIGINT AS n_lines, count(DISTINCT order_id)::BIGINT AS n_orders FROM lb GROUP BY 1
