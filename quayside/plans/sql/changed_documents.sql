WITH published AS (SELECT commodity, country, round(sum(foodvalue), 2) AS old_total FROM silver GROUP BY ALL),
wanted AS (SELECT commodity, country, round(sum(foodvalue), 2) AS new_total FROM revised_silver GROUP BY ALL)
SELECT coalesce(p.commodity, w.commodity) AS commodity, coalesce(p.country, w.country) AS country,
       CASE WHEN old_total IS NULL THEN 'insert' WHEN new_total IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       old_total, new_total
FROM published p FULL JOIN wanted w ON p.commodity IS NOT DISTINCT FROM w.commodity AND p.country = w.country
WHERE old_total IS DISTINCT FROM new_total
