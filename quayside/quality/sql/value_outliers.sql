WITH centred AS (
    SELECT record_id, commodity, country, yearnum, foodvalue, median(foodvalue) OVER series AS series_median
    FROM silver WHERE commodity IS NOT NULL AND isfinite(foodvalue)
    WINDOW series AS (PARTITION BY commodity, country)
    QUALIFY count(*) OVER series >= 5
),
spread AS (
    SELECT *, median(abs(foodvalue - series_median)) OVER (PARTITION BY commodity, country) AS series_mad FROM centred
)
SELECT *, 0.6745 * (foodvalue - series_median) / series_mad AS score
FROM spread WHERE series_mad > 0 AND abs(score) > 3.5
