WITH baskets AS (
    SELECT country, commodity, round(sum(foodvalue), 2) AS total
    FROM silver WHERE commodity IS NOT NULL GROUP BY ALL HAVING total > 0 AND isfinite(total)
),
parts AS (SELECT country, commodity, total / max(total) OVER (PARTITION BY country) AS part FROM baskets),
scaled AS (SELECT country, commodity, part / sqrt(sum(part * part) OVER (PARTITION BY country)) AS weight FROM parts),
cosines AS (
    SELECT a.country, b.country AS other_country, sum(a.weight * b.weight) AS similarity
    FROM scaled a JOIN scaled b ON a.commodity = b.commodity AND a.country <> b.country GROUP BY ALL
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY round(similarity, 9) DESC, other_country))::INTEGER
           AS similarity_rank,
       other_country, similarity
FROM cosines QUALIFY similarity_rank <= 5
