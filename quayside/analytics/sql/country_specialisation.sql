SELECT yearnum, country, commodity, total AS total_millionusd,
       total / sum(total) OVER (PARTITION BY yearnum, commodity) AS market_share,
       market_share * sum(total) OVER (PARTITION BY yearnum)
           / sum(total) OVER (PARTITION BY yearnum, country) AS advantage
FROM series_totals WHERE total > 0
