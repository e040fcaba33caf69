-- Daily sales per category and year smoothed at ten places by local quadratics over the nearest half of the days.
WITH valid AS (SELECT purchase_date, product_id, sales_amount FROM purchases WHERE order_id IS NOT NULL AND contact_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL),
cat AS (SELECT product_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category FROM products),
daily AS (SELECT coalesce(category, 'unknown') AS category, year(purchase_date)::INT AS year, dayofyear(purchase_date)::DOUBLE AS x, sum(sales_amount)::DOUBLE AS y
  FROM valid LEFT JOIN cat USING (product_id) GROUP BY 1, 2, 3),
places AS (SELECT category, year, p::INT AS point, count(*) AS n, min(x) + (max(x) - min(x)) * (p - 1) / 9.0 AS x0
  FROM daily, range(1, 11) r(p) GROUP BY category, year, p),
near AS (SELECT category, year, point, n, x0, y, x - x0 AS u,
  row_number() OVER (PARTITION BY category, year, point ORDER BY abs(x - x0)) AS k FROM places JOIN daily USING (category, year)),
reach AS (SELECT category, year, point, max(abs(u)) AS d FROM near WHERE k <= ceil(0.5 * n) GROUP BY ALL),
weighted AS (SELECT *, CASE WHEN d > 0 AND abs(u) < d THEN (1 - (abs(u) / d) ** 3) ** 3 ELSE 0 END AS w, u / nullif(d, 0) AS v
  FROM near JOIN reach USING (category, year, point)),
sums AS (SELECT category, year, point, x0, n, sum(w) AS a0, sum(w * v) AS a1, sum(w * v * v) AS a2, sum(w * v * v * v) AS a3,
  sum(w * v * v * v * v) AS a4, sum(w * y) AS b0, sum(w * v * y) AS b1, sum(w * v * v * y) AS b2,
  count(*) FILTER (w > 0) AS used, avg(y) FILTER (u = 0) AS here FROM weighted GROUP BY ALL)
SELECT category, year, point, x0, CASE WHEN n < 3 THEN NULL WHEN used < 3 THEN here
  ELSE (b0 * (a2 * a4 - a3 * a3) - a1 * (b1 * a4 - a3 * b2) + a2 * (b1 * a3 - a2 * b2))
     / (a0 * (a2 * a4 - a3 * a3) - a1 * (a1 * a4 - a3 * a2) + a2 * (a1 * a3 - a2 * a2)) END AS value
FROM sums
