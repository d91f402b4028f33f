SELECT commodity, try_cast(round(sum(foodvalue), 2) AS DECIMAL(15, 2)) AS total_millionusd
FROM silver WHERE commodity IS NOT NULL GROUP BY commodity
