SELECT row_number() OVER (ORDER BY category NULLS FIRST) AS line_no, category,
       round(avg(foodvalue), 2) AS promedio_millones_usd
FROM silver GROUP BY category
