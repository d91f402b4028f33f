SELECT row_number() OVER (ORDER BY total DESC, country) AS line_no, country, total AS totalvalue_millionusd
FROM country_totals
