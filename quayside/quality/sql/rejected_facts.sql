SELECT record_id, commodity, country, uom, category, yearnum, foodvalue, CASE
    WHEN coalesce(isnan(try_cast(foodvalue AS DOUBLE)), true) THEN 'bad_value'
    WHEN try_cast(trunc(try_cast(yearnum AS DOUBLE)) AS INTEGER) IS NULL THEN 'bad_year'
    WHEN country IS NULL THEN 'no_country'
    WHEN trim(upper(country), ' ') IN ('WORLD', 'WORLD (QUANTITY)', 'REST OF WORLD') THEN 'world_rollup'
    WHEN uom IS DISTINCT FROM 'Million $' THEN 'other_unit'
END AS reason
FROM import_facts WHERE reason IS NOT NULL
