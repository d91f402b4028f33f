SELECT * EXCLUDE (usable) FROM typed_facts
WHERE NOT isnan(foodvalue) AND yearnum IS NOT NULL AND country IS NOT NULL
