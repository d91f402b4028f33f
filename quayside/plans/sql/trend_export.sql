SELECT row_number() OVER (ORDER BY yearnum, country, category NULLS FIRST) AS line_no,
       yearnum, country, category, round(sum(foodvalue), 2) AS yearlyvalue_millionusd
FROM silver GROUP BY yearnum, country, category
