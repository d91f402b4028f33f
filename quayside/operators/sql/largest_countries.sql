SELECT country, total AS totalvalue_millionusd FROM country_totals ORDER BY total DESC, country LIMIT 5
