SELECT foodvalue AS raw_text, count(*) AS fact_rows, try_cast(foodvalue AS DOUBLE) AS read_as
FROM import_facts GROUP BY foodvalue
