WITH totals AS (
    SELECT category, commodity, country, yearnum, uom, round(sum(foodvalue), 2) AS total
    FROM figures GROUP BY ALL HAVING total > 0
),
priced AS (
    SELECT category, commodity, country, yearnum, q.uom, q.total AS quantity, m.total / q.total AS price
    FROM totals m JOIN totals q USING (category, commodity, country, yearnum)
    WHERE m.uom = 'Million $' AND q.uom IN ('1,000 mt', '1,000 liters')
),
links AS (
    SELECT category, a.yearnum, count(*) AS matched_items,
           sum(a.price * b.quantity) / sum(b.price * b.quantity) AS laspeyres,
           sum(a.price * a.quantity) / sum(b.price * a.quantity) AS paasche
    FROM priced a JOIN priced b USING (category, commodity, country, uom)
    WHERE b.yearnum = a.yearnum::BIGINT - 1 GROUP BY ALL
)
SELECT *, 100 * product(sqrt(laspeyres * paasche)) OVER (PARTITION BY category ORDER BY yearnum) AS chained_index
FROM links
