-- Band-by-weekday table with expected counts and Pearson residuals.
WITH valid AS (SELECT order_id, contact_id, purchase_date, product_id, quantity, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL), o AS (SELECT order_id, sum(sales_amount) AS a FROM valid GROUP BY 1),
lb AS (SELECT coalesce(CASE WHEN a >= 0 AND a <= 50 THEN '[0,50]' WHEN a > 50 AND a <= 100 THEN '(50,100]' WHEN a > 100 AND a <= 200 THEN '(100,200]' WHEN a > 200 AND a <= 500 THEN '(200,500]' WHEN a > 500 AND a <= 1000 THEN '(500,1000]' END, 'none') AS band, isodow(v.purchase_date) AS weekday FROM valid v JOIN o USING (order_id)),
b AS (SELECT band, count(*) AS bt FROM lb GROUP BY 1),
w AS (SELECT weekday, count(*) AS wt FROM lb GROUP BY 1),
n AS (SELECT count(*) AS n FROM lb),
cell AS (SELECT band, weekday, count(*) AS c FROM lb GROUP BY 1, 2)
SELECT b.band, w.weekday::INT AS weekday, coalesce(cell.c, 0)::BIGINT AS observed,
       bt::DOUBLE * wt / n AS expected,
       (coalesce(cell.c, 0) - bt::DOUBLE * wt / n) / sqrt(bt::DOUBLE * wt / n) AS residual
FROM b CROSS JOIN w CROSS JOIN n LEFT JOIN cell ON cell.band = b.band AND cell.weekday = w.weekday
