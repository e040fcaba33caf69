-- Shape of log 2013 spend of retained customers: bias-corrected skewness and kurtosis.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), kept AS (SELECT * FROM valid WHERE sales_amount >= 0 OR quantity >= 0), y AS (SELECT *, year(purchase_date) AS year FROM kept),
anchor AS (SELECT year, max(purchase_date) AS a FROM y GROUP BY 1),
feat AS (SELECT y.year, contact_id, datediff('day', max(purchase_date), any_value(anchor.a))::INT AS days_since_last_purchase,
         count(DISTINCT order_id)::BIGINT AS order_num, sum(sales_amount) AS total_sales,
         count(DISTINCT product_id)::BIGINT AS product_num,
         datediff('day', min(purchase_date), max(purchase_date))::INT AS active_days
  FROM y JOIN anchor USING (year) GROUP BY 1, 2), nexty AS (SELECT contact_id, sum(sales_amount) AS s FROM kept WHERE purchase_date >= DATE '2013-01-01' AND purchase_date < DATE '2014-01-01' GROUP BY 1),
retained AS (SELECT contact_id, days_since_last_purchase, order_num, total_sales, product_num, active_days, nexty.s AS nexty_total_sales FROM feat JOIN nexty USING (contact_id) WHERE feat.year = 2012), x AS (SELECT ln(nexty_total_sales::DOUBLE) AS x FROM retained WHERE nexty_total_sales > 0),
m AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.5) AS med, avg(x) AS mean, stddev_samp(x) AS sd FROM x),
c AS (SELECT avg(pow(x - mean, 2)) AS m2, avg(pow(x - mean, 3)) AS m3, avg(pow(x - mean, 4)) AS m4 FROM x, m)
SELECT n::BIGINT AS n, mn AS min, mx AS max, med AS median, mean, sd,
  (m3 / pow(m2, 1.5)) * sqrt(n * (n - 1.0)) / (n - 2) AS skewness,
  (n - 1.0) / ((n - 2.0) * (n - 3.0)) * ((n + 1) * (m4 / (m2 * m2) - 3) + 6) + 3 AS kurtosis
FROM m, c
