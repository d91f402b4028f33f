WITH shares AS (
    SELECT *, total / sum(total) OVER (PARTITION BY commodity, yearnum) AS part FROM series_totals WHERE total > 0
)
SELECT commodity, yearnum, count(*) AS supplier_count, sum(part * part) AS hhi,
       first(country ORDER BY total DESC, country) AS top_country, max(part) AS top_share
FROM shares GROUP BY commodity, yearnum
