WITH wanted AS (SELECT unnest(['commodity', 'country', 'uom', 'category', 'yearnum', 'foodvalue']) AS column_name),
cells AS (
    SELECT column_name, cell FROM import_facts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (commodity, country, uom, category, yearnum, foodvalue))
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS copies FROM cells)
SELECT column_name, count(copies) - count(cell) AS null_rows,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_rows,
       count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_rows,
       count(*) FILTER (contains(cell, chr(65533))) AS damaged_rows,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY copies DESC, cell) AS top_value, coalesce(max(copies), 0) AS top_rows
FROM wanted LEFT JOIN counted USING (column_name) GROUP BY column_name
