SELECT commodity, country, yearnum, total AS total_millionusd,
       avg(total) OVER (series RANGE 2 PRECEDING) AS moving_average,
       round(sum(total) OVER series, 2) AS running_total
FROM series_totals WINDOW series AS (PARTITION BY commodity, country ORDER BY yearnum::BIGINT)
