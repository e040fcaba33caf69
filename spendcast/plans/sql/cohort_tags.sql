-- December buyers and one-time buyers of 2012.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), kept AS (SELECT * FROM valid WHERE sales_amount >= 0 OR quantity >= 0), y AS (SELECT *, year(purchase_date) AS year FROM kept),
anchor AS (SELECT year, max(purchase_date) AS a FROM y GROUP BY 1),
feat AS (SELECT y.year, contact_id, datediff('day', max(purchase_date), any_value(anchor.a))::INT AS days_since_last_purchase,
         count(DISTINCT order_id)::BIGINT AS order_num, sum(sales_amount) AS total_sales,
         count(DISTINCT product_id)::BIGINT AS product_num,
         datediff('day', min(purchase_date), max(purchase_date))::INT AS active_days
  FROM y JOIN anchor USING (year) GROUP BY 1, 2)
SELECT DISTINCT contact_id, 'december' AS cohort FROM kept WHERE purchase_date >= DATE '2012-12-01' AND purchase_date < DATE '2013-01-01'
UNION ALL
SELECT contact_id, 'onetime' FROM feat WHERE year = 2012 AND order_num = 1
