SELECT country, total AS totalvalue_millionusd, count(*) OVER () AS total_countries,
       sum(total) OVER () AS total_imports_million_usd, avg(total) OVER () AS avg_imports_million_usd,
       max(total) OVER () AS max_imports_million_usd, min(total) OVER () AS min_imports_million_usd
FROM country_totals
QUALIFY row_number() OVER (ORDER BY total DESC, country) <= 5
UNION ALL
SELECT NULL, NULL, 0, NULL, NULL, NULL, NULL WHERE NOT EXISTS (FROM country_totals)
