WITH spans AS (
    SELECT commodity, country, yearnum AS previous_year, total,
           lead(yearnum) OVER series AS next_year, lead(total) OVER series AS next_total
    FROM series_totals WINDOW series AS (PARTITION BY commodity, country ORDER BY yearnum)
)
SELECT commodity, country, y::INTEGER AS yearnum, previous_year, next_year,
       total + (next_total - total) * (y - previous_year) / (next_year::BIGINT - previous_year) AS filled_value
FROM spans JOIN range(1900, 2101) years(y) ON y > previous_year AND y < next_year
