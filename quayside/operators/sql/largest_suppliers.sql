SELECT country, try_cast(total AS DECIMAL(15, 2)) AS millones_usd
FROM country_totals WHERE NOT contains(country, 'WORLD') ORDER BY total DESC, country LIMIT 5
