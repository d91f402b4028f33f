WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY commodity, country, yearnum ORDER BY reported_at DESC NULLS LAST, record_id DESC, foodvalue DESC
    ) = 1 AS latest
    FROM silver WHERE commodity IS NOT NULL
)
SELECT commodity, country, yearnum, max(record_id) FILTER (latest) AS record_id,
       max(foodvalue) FILTER (latest) AS foodvalue, count(*) AS fact_rows,
       round(coalesce(sum(foodvalue) FILTER (NOT latest), 0), 2) AS overcount
FROM ranked GROUP BY commodity, country, yearnum
