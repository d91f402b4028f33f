WITH regions AS (
    SELECT yearnum, category, region_name, round(sum(foodvalue), 2) AS total_millionusd,
           round(sum(sum(foodvalue)) OVER (PARTITION BY yearnum, category), 2) AS whole
    FROM silver LEFT JOIN countries USING (country) GROUP BY yearnum, category, region_name
)
SELECT * EXCLUDE (whole), CASE WHEN whole > 0 THEN total_millionusd / whole END AS share FROM regions
