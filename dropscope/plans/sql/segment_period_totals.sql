SELECT week, SUM(revenue) AS total_revenue, SUM(units_sold) AS total_units
FROM pos_transactions
WHERE region = 'Harbourside' AND category = 'Fresh Produce'
GROUP BY week
