WITH RECURSIVE named AS (FROM silver WHERE commodity IS NOT NULL),
by_commodity AS (SELECT yearnum, commodity, round(sum(foodvalue), 2) AS row_target FROM named GROUP BY ALL),
by_country AS (SELECT yearnum, country, round(sum(foodvalue), 2) AS column_target FROM named GROUP BY ALL),
steps AS (
    SELECT 0 AS step, yearnum, commodity, country, total AS seed_value, row_target, column_target, total AS cell
    FROM (SELECT * REPLACE (yearnum::BIGINT + 1 AS yearnum) FROM series_totals)
    JOIN by_commodity USING (yearnum, commodity) JOIN by_country USING (yearnum, country)
    WHERE total > 0 AND row_target > 0 AND column_target > 0
    UNION ALL
    SELECT step + 1, yearnum, commodity, country, seed_value, row_target, column_target, cell * CASE
        WHEN step % 2 = 0 THEN row_target / sum(cell) OVER (PARTITION BY yearnum, commodity)
        ELSE column_target / sum(cell) OVER (PARTITION BY yearnum, country)
    END
    FROM steps WHERE step < 40
)
SELECT yearnum::INTEGER AS yearnum, commodity, country, seed_value, cell AS balanced_value FROM steps WHERE step = 40
