SELECT *, CASE WHEN sale_date < DATE '2025-11-24' THEN 'Week_1' ELSE 'Week_2' END AS period
FROM pos_transactions
WHERE sale_date >= DATE '2025-11-17' AND sale_date < DATE '2025-12-01'
