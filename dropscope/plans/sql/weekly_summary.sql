SELECT region, category, w1_revenue AS week1_revenue, w2_revenue AS week2_revenue,
       w1_units AS week1_units, w2_units AS week2_units
FROM (SELECT region, category, COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0) AS w1_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0) AS w2_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W47' THEN units_sold END), 0) AS w1_units,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN units_sold END), 0) AS w2_units
  FROM pos_transactions GROUP BY region, category) s
