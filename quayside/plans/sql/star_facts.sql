WITH names AS (
    SELECT unnest(['country', 'commodity', 'category']) AS dimension, unnest([country, commodity, category]) AS member,
           release_date >= DATE '2020-01-01' AS second_load
    FROM silver
),
members AS (
    SELECT dimension, member,
           if(member IS NULL, 0, count(member) OVER (PARTITION BY dimension ORDER BY min(second_load), member)) AS id
    FROM names GROUP BY dimension, member
)
SELECT record_id, yearnum, foodvalue, a.id AS country_key, b.id AS commodity_key, c.id AS category_key,
       s.country, region_name, commodity, category
FROM silver s
JOIN members a ON a.dimension = 'country' AND a.member IS NOT DISTINCT FROM s.country
JOIN members b ON b.dimension = 'commodity' AND b.member IS NOT DISTINCT FROM commodity
JOIN members c ON c.dimension = 'category' AND c.member IS NOT DISTINCT FROM category
LEFT JOIN countries ON countries.country = s.country
