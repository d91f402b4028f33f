SELECT yearnum, category, round(sum(foodvalue), 2) AS yearlyvalue_millionusd FROM silver GROUP BY ALL
