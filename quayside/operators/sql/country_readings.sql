SELECT country AS raw_text, count(*) AS fact_rows, trim(upper(country), ' ') AS read_as
FROM import_facts GROUP BY country
