WITH exports(export_name, schema_text) AS (
    VALUES ('trend_csv', 'YearNum int, Country string, Category string, YearlyValue_MillionUSD double'),
           ('documents', 'Country string, TotalValue_MillionUSD double')
),
records AS (
    SELECT 'trend_csv' AS export_name, row_number() OVER (ORDER BY yearnum, country, category NULLS FIRST) AS place,
           yearnum, country, category, round(sum(foodvalue), 2) AS value_millionusd, count(*) OVER () AS size
    FROM silver GROUP BY yearnum, country, category
    UNION ALL
    SELECT 'documents', row_number() OVER (ORDER BY total DESC, country), NULL, country, NULL, total, count(*) OVER ()
    FROM country_totals
)
SELECT export_name, coalesce(place, 0)::INTEGER AS sample_no, yearnum, country, category, value_millionusd,
       coalesce(size, 0) AS row_count, schema_text
FROM exports LEFT JOIN (FROM records WHERE place <= 5) USING (export_name)
