SELECT 'by_country' AS mart, country, NULL::INTEGER AS yearnum, NULL::VARCHAR AS category, total AS value_millionusd
FROM country_totals
UNION ALL
SELECT 'by_year_category', NULL, yearnum, category, round(sum(foodvalue), 2) FROM silver GROUP BY yearnum, category
