-- Daily totals of 2012 and 2013 side by side by day of year.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), daily AS (SELECT purchase_date, sum(sales_amount) AS total_sales FROM valid GROUP BY purchase_date)
SELECT dayofyear(purchase_date) AS day_num,
       sum(CASE WHEN year(purchase_date) = 2012 THEN total_sales END) AS total_2012,
       sum(CASE WHEN year(purchase_date) = 2013 THEN total_sales END) AS total_2013
FROM daily WHERE purchase_date >= DATE '2012-01-01' AND purchase_date < DATE '2014-01-01'
GROUP BY 1
