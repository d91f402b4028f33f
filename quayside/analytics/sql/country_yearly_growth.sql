WITH ranked AS (
    SELECT country, yearnum, round(sum(foodvalue), 2) AS total_millionusd,
           (rank() OVER (PARTITION BY yearnum ORDER BY total_millionusd DESC))::INTEGER AS year_rank
    FROM silver GROUP BY country, yearnum
)
SELECT r.*, p.total_millionusd AS previous_total, p.year_rank AS previous_rank,
       CASE WHEN previous_total > 0 THEN (r.total_millionusd - previous_total) / previous_total END AS growth
FROM ranked r LEFT JOIN ranked p ON p.country = r.country AND p.yearnum = r.yearnum::BIGINT - 1
