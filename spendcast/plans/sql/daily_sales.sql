-- Total sales per day with calendar columns (ISO week with the calendar year).
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), daily AS (SELECT purchase_date, sum(sales_amount) AS total_sales FROM valid GROUP BY purchase_date)
SELECT purchase_date, total_sales, month(purchase_date) AS month, isodow(purchase_date) AS weekday,
       week(purchase_date) AS week, year(purchase_date) AS year, quarter(purchase_date) AS quarter,
       dayofyear(purchase_date) AS day_num
FROM daily
