WITH survivors AS (
    SELECT fields, headings FROM delivered
    WHERE uom = 'Million $' AND NOT isnan(try_cast(foodvalue AS DOUBLE))
      AND try_cast(trunc(try_cast(yearnum AS DOUBLE)) AS INTEGER) IS NOT NULL
      AND trim(upper(country), ' ') NOT IN ('WORLD', 'WORLD (QUANTITY)', 'REST OF WORLD')
),
cells AS (SELECT fields, headings, unnest(list_distinct(headings)) AS column_name FROM survivors)
SELECT column_name, count(nullif(fields[list_position(headings, column_name)], '')) AS filled_rows,
       (SELECT count(*) FROM survivors) - filled_rows AS null_rows
FROM cells WHERE column_name <> '' GROUP BY column_name
