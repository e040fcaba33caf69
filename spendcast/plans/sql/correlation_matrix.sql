-- Pearson correlations among the five features and the label.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), kept AS (SELECT * FROM valid WHERE sales_amount >= 0 OR quantity >= 0), y AS (SELECT *, year(purchase_date) AS year FROM kept),
anchor AS (SELECT year, max(purchase_date) AS a FROM y GROUP BY 1),
feat AS (SELECT y.year, contact_id, datediff('day', max(purchase_date), any_value(anchor.a))::INT AS days_since_last_purchase,
         count(DISTINCT order_id)::BIGINT AS order_num, sum(sales_amount) AS total_sales,
         count(DISTINCT product_id)::BIGINT AS product_num,
         datediff('day', min(purchase_date), max(purchase_date))::INT AS active_days
  FROM y JOIN anchor USING (year) GROUP BY 1, 2), nexty AS (SELECT contact_id, sum(sales_amount) AS s FROM kept WHERE purchase_date >= DATE '2013-01-01' AND purchase_date < DATE '2014-01-01' GROUP BY 1),
labelled AS (SELECT contact_id, days_since_last_purchase, order_num, total_sales, product_num, active_days,
         coalesce(nexty.s, 0)::DECIMAL(28,2) AS nexty_total_sales FROM feat LEFT JOIN nexty USING (contact_id) WHERE feat.year = 2012), ld AS (SELECT contact_id, days_since_last_purchase::DOUBLE AS days_since_last_purchase, order_num::DOUBLE AS order_num, total_sales::DOUBLE AS total_sales, product_num::DOUBLE AS product_num, active_days::DOUBLE AS active_days, nexty_total_sales::DOUBLE AS nexty_total_sales FROM labelled),
long AS (UNPIVOT ld ON days_since_last_purchase, order_num, total_sales, product_num, active_days, nexty_total_sales INTO NAME feature VALUE value), l2 AS (SELECT contact_id, feature, value FROM long),
pairs AS (SELECT a.feature AS col_a, b.feature AS col_b, covar_samp(a.value, b.value) AS cv, stddev_samp(a.value) AS sa, stddev_samp(b.value) AS sb
  FROM l2 a JOIN l2 b USING (contact_id) GROUP BY 1, 2)
SELECT col_a, col_b, CASE WHEN sa * sb > 0 THEN (CASE WHEN col_a = col_b THEN 1.0 ELSE cv / (sa * sb) END) END AS r FROM pairs
