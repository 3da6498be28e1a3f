WITH r AS (SELECT DISTINCT ON (txn_id, batch_id) txn_id, batch_id, units_sold, unit_price FROM pos_transactions),
c AS (SELECT txn_id, batch_id, CAST(units_sold * unit_price AS DECIMAL(18,2)) AS revenue_calc FROM r)
SELECT txn_id, batch_id, revenue_calc,
       CAST(sign(revenue_calc) * floor(abs(revenue_calc) * 35 + 0.5) / 100 AS DECIMAL(18,2)) AS cost_calc
FROM c
