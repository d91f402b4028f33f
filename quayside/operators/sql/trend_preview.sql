SELECT yearnum, country, category, round(sum(foodvalue), 2) AS yearlyvalue_millionusd
FROM silver GROUP BY ALL ORDER BY yearnum, country, category NULLS FIRST LIMIT 5
