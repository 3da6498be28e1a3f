WITH slots AS (
  SELECT o.store_id, CAST(d AS DATE) AS sale_date, s.shift
  FROM outlets o, range(DATE '2025-11-03', DATE '2025-12-01', INTERVAL 1 DAY) t(d),
       (VALUES ('early'), ('mid'), ('late')) s(shift)
  WHERE o.opened_on <= CAST(d AS DATE) AND (o.closed_on IS NULL OR CAST(d AS DATE) <= o.closed_on)
)
SELECT store_id, sale_date, shift FROM slots x
WHERE NOT EXISTS (SELECT 1 FROM pos_transactions p
                  WHERE p.store_id = x.store_id AND p.sale_date = x.sale_date AND p.shift = x.shift)
