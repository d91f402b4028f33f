WITH active AS (SELECT category, commodity, country, yearnum::BIGINT AS y, sum(foodvalue) AS amount FROM silver GROUP BY ALL),
compared AS (
    SELECT coalesce(a.category, b.category) AS category, coalesce(a.y, b.y + 1) AS y,
           a.amount AS this_year, b.amount AS last_year
    FROM active a FULL JOIN active b
      ON a.category IS NOT DISTINCT FROM b.category AND a.commodity IS NOT DISTINCT FROM b.commodity
     AND a.country = b.country AND a.y = b.y + 1
)
SELECT category, y::INTEGER AS yearnum, count(*) - count(last_year) AS new_count,
       count(*) - count(this_year) AS lost_count, count(this_year - last_year) AS kept_count,
       round(coalesce(sum(this_year) FILTER (last_year IS NULL), 0), 2) AS new_value,
       round(coalesce(sum(last_year) FILTER (this_year IS NULL), 0), 2) AS lost_value,
       round(coalesce(sum(this_year - last_year), 0), 2) AS kept_change
FROM compared WHERE y IN (SELECT y FROM active) AND y - 1 IN (SELECT y FROM active)
GROUP BY category, y
