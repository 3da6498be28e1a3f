SELECT CAST(d AS DATE) AS sale_date, o.region, o.store_id, c.category, c.product_name, s.shift
FROM outlets o
CROSS JOIN (SELECT DISTINCT category, product_name FROM catalog) c
CROSS JOIN range(DATE '2025-11-03', DATE '2025-12-01', INTERVAL 1 DAY) t(d)
CROSS JOIN (VALUES ('early'), ('mid'), ('late')) s(shift)
