WITH span AS (
  SELECT * FROM pos_transactions WHERE sale_date BETWEEN DATE '2025-11-03' AND DATE '2025-11-30'
), trading AS (
  SELECT store_id, sale_date, row_number() OVER (PARTITION BY store_id ORDER BY sale_date) AS n
  FROM (SELECT DISTINCT store_id, sale_date FROM span)
), products AS (
  SELECT DISTINCT store_id, product_name FROM span WHERE units_sold > 0 AND product_name IS NOT NULL
), sold AS (
  SELECT DISTINCT store_id, product_name, sale_date, TRUE AS yes FROM span WHERE units_sold > 0
), days AS (
  SELECT p.store_id, p.product_name, t.sale_date, t.n, s.yes IS NOT NULL AS sold,
         t.n - row_number() OVER (PARTITION BY p.store_id, p.product_name, s.yes IS NOT NULL ORDER BY t.n) AS run
  FROM products p JOIN trading t USING (store_id)
  LEFT JOIN sold s ON s.store_id = p.store_id AND s.product_name = p.product_name AND s.sale_date = t.sale_date
), runs AS (
  SELECT store_id, product_name, sold, MIN(sale_date) AS first_day, MAX(sale_date) AS last_day, COUNT(*) AS days, MIN(n) AS n
  FROM days GROUP BY store_id, product_name, sold, run
), ordered AS (
  SELECT *, lag(days) OVER w AS before, lead(days) OVER w IS NOT NULL AS ended
  FROM runs WINDOW w AS (PARTITION BY store_id, product_name ORDER BY n)
), outages AS (
  SELECT o.region, r.* FROM ordered r LEFT JOIN outlets o USING (store_id) WHERE NOT sold AND days >= 2 AND before >= 7
)
SELECT region, store_id, product_name, first_day, last_day, CAST(days AS INTEGER) AS days, ended,
       CASE WHEN region IS NOT NULL THEN (
         SELECT COUNT(DISTINCT x.store_id) FROM outages x
         WHERE x.region = a.region AND x.product_name = a.product_name AND a.first_day BETWEEN x.first_day AND x.last_day) END AS stores_out
FROM outages a
