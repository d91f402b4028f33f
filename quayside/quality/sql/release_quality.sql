SELECT release_date, count(*) AS raw_rows,
       count(*) FILTER (foodvalue IS NULL OR isnan(foodvalue) OR yearnum IS NULL OR country IS NULL) AS invalid_rows,
       count(*) FILTER (NOT usable) - invalid_rows AS rollup_rows,
       count(*) FILTER (usable AND uom IS DISTINCT FROM 'Million $') AS other_unit_rows,
       count(*) FILTER (usable AND uom = 'Million $') AS kept_rows,
       5 * invalid_rows <= raw_rows AS passed
FROM typed_facts GROUP BY release_date
