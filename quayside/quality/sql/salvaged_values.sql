WITH unread AS (
    SELECT record_id, trim(commodity, ' ') AS commodity, trim(upper(country), ' ') AS country,
           try_cast(trunc(try_cast(yearnum AS DOUBLE)) AS INTEGER) AS yearnum,
           foodvalue AS raw_value, trim(foodvalue, ' *') AS digits
    FROM import_facts WHERE uom = 'Million $' AND try_cast(foodvalue AS DOUBLE) IS NULL
)
SELECT * EXCLUDE (digits), CASE
    WHEN regexp_full_match(digits, '[+-]?[1-9]\d{0,2}(,\d{3})+(\.\d+)?') THEN 'thousands_separator'
    WHEN regexp_full_match(digits, '[+-]?\d+,\d\d?') THEN 'decimal_comma'
    WHEN regexp_full_match(digits, '[+-]?\d+(\.\d+)?') THEN 'footnote_mark'
END AS repair,
try_cast(replace(digits, ',', CASE repair WHEN 'decimal_comma' THEN '.' ELSE '' END) AS DOUBLE) AS foodvalue
FROM unread
WHERE repair IS NOT NULL AND yearnum IS NOT NULL AND country NOT IN ('WORLD', 'WORLD (QUANTITY)', 'REST OF WORLD')
