-- Per calendar year counts and amount statistics of valid lines.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL)
SELECT year(purchase_date) AS year, count(*)::BIGINT AS rows, count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT contact_id)::BIGINT AS customers, count(DISTINCT product_id)::BIGINT AS products,
       min(sales_amount)::DOUBLE AS min, avg(sales_amount)::DOUBLE AS mean,
       quantile_cont(sales_amount::DOUBLE, 0.5) AS median, max(sales_amount)::DOUBLE AS max,
       avg(quantity)::DOUBLE AS mean_quantity,
       CASE WHEN avg(quantity) <> 0 THEN avg(sales_amount)::DOUBLE / avg(quantity) END AS avg_prod_price
FROM valid GROUP BY 1
