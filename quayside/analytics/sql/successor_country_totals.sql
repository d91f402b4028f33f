WITH RECURSIVE later_names(country, later) AS (
    SELECT country, successor FROM countries WHERE successor IS NOT NULL
    UNION
    SELECT n.country, c.successor FROM later_names n JOIN countries c ON c.country = n.later AND c.successor IS NOT NULL
),
present AS (FROM later_names WHERE later NOT IN (SELECT country FROM later_names))
SELECT coalesce(later, country) AS current_country, yearnum, count(DISTINCT country) AS source_names,
       count(*) AS fact_rows, round(sum(foodvalue), 2) AS total_millionusd
FROM silver LEFT JOIN present USING (country) GROUP BY ALL
