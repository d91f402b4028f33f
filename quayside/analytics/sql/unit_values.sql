WITH quantities AS (
    SELECT commodity, country, yearnum, uom, round(sum(foodvalue), 2) AS quantity
    FROM figures WHERE uom IN ('1,000 mt', '1,000 liters') GROUP BY ALL
)
SELECT commodity, country, yearnum, uom, total AS total_millionusd, quantity,
       CASE WHEN total > 0 AND quantity > 0 THEN 1000 * total / quantity END AS usd_per_unit
FROM series_totals JOIN quantities USING (commodity, country, yearnum)
