SELECT week, SUM(revenue) AS total_revenue, SUM(units_sold) AS total_units, COUNT(*) AS transaction_count
FROM pos_transactions
GROUP BY week
