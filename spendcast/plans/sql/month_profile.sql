-- Mean daily sales total per calendar year and month.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), daily AS (SELECT purchase_date, sum(sales_amount) AS total_sales FROM valid GROUP BY purchase_date)
SELECT year(purchase_date) AS year, month(purchase_date) AS month, avg(total_sales)::DOUBLE AS mean_daily_sales,
       count(*)::BIGINT AS n_days
FROM daily GROUP BY 1, 2
