SELECT yearnum, country, category, count(*) AS fact_rows, round(sum(foodvalue), 2) AS thousand_tonnes
FROM figures WHERE uom = '1,000 mt' GROUP BY ALL
