SELECT category, round(avg(foodvalue), 2) AS promedio_millones_usd FROM silver GROUP BY category
