SELECT grouping(yearnum, country, category)::INTEGER AS rolled_up, yearnum, country, category, count(*) AS fact_rows,
       count(DISTINCT commodity) AS commodity_count, round(sum(foodvalue), 2) AS total_millionusd
FROM silver GROUP BY CUBE (yearnum, country, category) HAVING count(*) > 0
