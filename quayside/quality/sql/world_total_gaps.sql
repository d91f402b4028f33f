SELECT commodity, yearnum, round(sum(foodvalue) FILTER (country = 'WORLD'), 2) AS world_total,
       round(coalesce(sum(foodvalue) FILTER (country = 'REST OF WORLD'), 0), 2) AS rest_total,
       round(coalesce(sum(foodvalue) FILTER (usable), 0), 2) AS country_total,
       round(world_total - rest_total - country_total, 2) + 0 AS gap
FROM typed_facts
WHERE uom = 'Million $' AND commodity IS NOT NULL AND yearnum IS NOT NULL AND NOT isnan(foodvalue)
GROUP BY commodity, yearnum HAVING bool_or(country = 'WORLD')
