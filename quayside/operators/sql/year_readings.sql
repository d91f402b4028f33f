SELECT yearnum AS raw_text, count(*) AS fact_rows, try_cast(trunc(try_cast(yearnum AS DOUBLE)) AS INTEGER) AS read_as
FROM import_facts GROUP BY yearnum
