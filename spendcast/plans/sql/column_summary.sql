-- Row and null counts per column; order statistics of quantity and amount.
WITH n AS (SELECT count(*) AS n FROM purchases),
nulls AS (
  SELECT 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM purchases UNION ALL
  SELECT 'contact_id', count(*) FILTER (WHERE contact_id IS NULL) FROM purchases UNION ALL
  SELECT 'purchase_date', count(*) FILTER (WHERE purchase_date IS NULL) FROM purchases UNION ALL
  SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM purchases UNION ALL
  SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM purchases UNION ALL
  SELECT 'sales_amount', count(*) FILTER (WHERE sales_amount IS NULL) FROM purchases UNION ALL
  SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM purchases),
st AS (
  SELECT 'quantity' AS "column", min(quantity)::DOUBLE AS min, quantile_cont(quantity::DOUBLE, 0.25) AS q1,
         quantile_cont(quantity::DOUBLE, 0.5) AS median, avg(quantity)::DOUBLE AS mean,
         quantile_cont(quantity::DOUBLE, 0.75) AS q3, max(quantity)::DOUBLE AS max FROM purchases
  UNION ALL
  SELECT 'sales_amount', min(sales_amount)::DOUBLE, quantile_cont(sales_amount::DOUBLE, 0.25),
         quantile_cont(sales_amount::DOUBLE, 0.5), avg(sales_amount)::DOUBLE,
         quantile_cont(sales_amount::DOUBLE, 0.75), max(sales_amount)::DOUBLE FROM purchases)
SELECT nulls."column", n.n::BIGINT AS n, nulls.nulls::BIGINT AS nulls, st.min, st.q1, st.median, st.mean, st.q3, st.max
FROM nulls CROSS JOIN n LEFT JOIN st USING ("column")
