SELECT commodity, round(sum(foodvalue), 2) AS total_millionusd
FROM silver WHERE commodity IS NOT NULL GROUP BY ALL ORDER BY total_millionusd DESC, commodity
