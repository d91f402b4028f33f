SELECT country, round(sum(foodvalue), 2) AS gross_total,
       round(sum(CASE WHEN commodity LIKE 'Total %' THEN 0 ELSE foodvalue END), 2) AS net_total,
       count(*) FILTER (commodity LIKE 'Total %') AS subtotal_rows
FROM silver GROUP BY country
