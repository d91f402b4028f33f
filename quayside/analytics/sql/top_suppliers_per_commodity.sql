SELECT commodity, yearnum,
       (row_number() OVER (PARTITION BY commodity, yearnum ORDER BY total DESC, country))::INTEGER AS supplier_rank,
       country, total AS total_millionusd
FROM series_totals WHERE NOT contains(country, 'WORLD') QUALIFY supplier_rank <= 5
