SELECT count(*) AS total_countries, sum(total) AS total_imports_million_usd, avg(total) AS avg_imports_million_usd,
       max(total) AS max_imports_million_usd, min(total) AS min_imports_million_usd
FROM country_totals
