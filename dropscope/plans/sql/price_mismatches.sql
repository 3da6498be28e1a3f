WITH r AS (SELECT DISTINCT ON (txn_id, batch_id) * FROM pos_transactions),
k AS (SELECT category, product_name, COUNT(*) AS n, MAX(unit_price) AS price FROM catalog GROUP BY category, product_name),
j AS (SELECT r.*, k.n, k.price FROM r LEFT JOIN k ON r.category = k.category AND r.product_name = k.product_name)
SELECT txn_id, batch_id, 'price_differs' AS issue FROM j WHERE n = 1 AND unit_price <> price
UNION ALL
SELECT txn_id, batch_id, 'revenue_differs' FROM j WHERE revenue <> units_sold * unit_price
UNION ALL
SELECT txn_id, batch_id, 'cost_differs' FROM j
WHERE cost <> CAST(sign(revenue) * floor(abs(revenue) * 35 + 0.5) / 100 AS DECIMAL(18,2))
