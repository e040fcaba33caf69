-- Sturges histograms of 2013 spend under six transforms.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), kept AS (SELECT * FROM valid WHERE sales_amount >= 0 OR quantity >= 0), y AS (SELECT *, year(purchase_date) AS year FROM kept),
anchor AS (SELECT year, max(purchase_date) AS a FROM y GROUP BY 1),
feat AS (SELECT y.year, contact_id, datediff('day', max(purchase_date), any_value(anchor.a))::INT AS days_since_last_purchase,
         count(DISTINCT order_id)::BIGINT AS order_num, sum(sales_amount) AS total_sales,
         count(DISTINCT product_id)::BIGINT AS product_num,
         datediff('day', min(purchase_date), max(purchase_date))::INT AS active_days
  FROM y JOIN anchor USING (year) GROUP BY 1, 2), nexty AS (SELECT contact_id, sum(sales_amount) AS s FROM kept WHERE purchase_date >= DATE '2013-01-01' AND purchase_date < DATE '2014-01-01' GROUP BY 1),
retained AS (SELECT contact_id, days_since_last_purchase, order_num, total_sales, product_num, active_days, nexty.s AS nexty_total_sales FROM feat JOIN nexty USING (contact_id) WHERE feat.year = 2012), yy AS (SELECT nexty_total_sales::DOUBLE AS y FROM retained WHERE nexty_total_sales > 0),
t AS (SELECT y, ln(y) AS "ln", pow(y, 0.5) AS "pow_0.5", pow(y, 0.3) AS "pow_0.3", pow(y, -0.5) AS "pow_-0.5", pow(y, -1.5) AS "pow_-1.5" FROM yy),
long AS (UNPIVOT t ON y, "ln", "pow_0.5", "pow_0.3", "pow_-0.5", "pow_-1.5" INTO NAME transform VALUE value),
st AS (SELECT transform, min(value) lo, max(value) hi, CASE WHEN min(value) = max(value) THEN 1 ELSE ceil(log2(count(*)) + 1)::INT END AS b FROM long GROUP BY 1),
bins AS (SELECT transform, lo, hi, b, unnest(range(b)) AS bin FROM st),
c AS (SELECT l.transform, CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / ((hi - lo) / b)), b - 1) END::INT AS bin, count(*) AS n FROM long l JOIN st USING (transform) GROUP BY 1, 2)
SELECT transform, bin::INT AS bin, lo + bin * ((hi - lo) / b) AS lower, lo + (bin + 1) * ((hi - lo) / b) AS upper, coalesce(n, 0)::BIGINT AS count
FROM bins LEFT JOIN c USING (transform, bin)
