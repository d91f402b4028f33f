WITH totals AS (
    SELECT commodity, round(sum(foodvalue), 2) AS total_millionusd
    FROM silver WHERE commodity IS NOT NULL GROUP BY commodity HAVING total_millionusd > 0
)
SELECT *, row_number() OVER by_value AS value_rank,
       sum(total_millionusd) OVER by_value / sum(total_millionusd) OVER () AS cumulative_share
FROM totals WINDOW by_value AS (ORDER BY total_millionusd DESC, commodity)
