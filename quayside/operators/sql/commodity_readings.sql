SELECT commodity AS raw_text, count(*) AS fact_rows, trim(commodity, ' ') AS read_as
FROM import_facts GROUP BY commodity
