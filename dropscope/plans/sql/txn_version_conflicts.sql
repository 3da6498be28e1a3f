SELECT txn_id, COUNT(DISTINCT batch_id) AS versions,
       COUNT(DISTINCT (units_sold, unit_price, revenue, cost)) > 1 AS content_changed,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM pos_transactions
GROUP BY txn_id HAVING COUNT(DISTINCT batch_id) > 1
