SELECT yearnum, category, count(DISTINCT country) AS large_suppliers, round(sum(foodvalue), 2) AS their_millionusd
FROM silver
WHERE country IN (SELECT country FROM country_totals QUALIFY total >= 0.02 * sum(total) OVER ())
GROUP BY ALL
