WITH RECURSIVE later_names(country, later) AS (
    SELECT country, successor FROM countries WHERE successor IS NOT NULL
    UNION
    SELECT n.country, c.successor FROM later_names n JOIN countries c ON c.country = n.later AND c.successor IS NOT NULL
),
present AS (FROM later_names WHERE later NOT IN (SELECT country FROM later_names)),
revised AS (
    SELECT record_id, commodity, country, yearnum, foodvalue, reported_at FROM silver ANTI JOIN revisions USING (record_id)
    UNION ALL
    SELECT record_id, commodity, country, yearnum, foodvalue, revised_at FROM revisions
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) = 1 AND adds_row
),
unlisted AS (SELECT DISTINCT country FROM revised ANTI JOIN countries USING (country) WHERE country <> ''),
-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per character.
distances AS (
    SELECT u.country, c.country AS listed, list_distinct(string_split(u.country || c.country, '')) AS letters,
           levenshtein(
               array_to_string([chr(list_position(letters, x)) FOR x IN string_split(u.country, '')], ''),
               array_to_string([chr(list_position(letters, x)) FOR x IN string_split(c.country, '')], '')
           ) AS edits
    FROM unlisted u JOIN countries c ON abs(length(u.country) - length(c.country)) <= 2
),
nearest AS (SELECT country, first(listed ORDER BY edits, listed) AS listed FROM distances WHERE edits <= 2 GROUP BY country),
repaired AS (
    SELECT record_id, commodity, coalesce(listed, country) AS country, yearnum, foodvalue, reported_at
    FROM revised LEFT JOIN nearest USING (country)
),
net AS (FROM repaired WHERE commodity IS NULL OR NOT starts_with(commodity, 'Total ')),
latest AS (
    FROM net QUALIFY commodity IS NULL OR 1 = row_number() OVER (
        PARTITION BY commodity, country, yearnum ORDER BY reported_at DESC NULLS LAST, record_id DESC, foodvalue DESC
    )
),
steps AS (
    SELECT 0 AS step, country, yearnum, foodvalue FROM silver
    UNION ALL SELECT 1, country, yearnum, foodvalue FROM revised
    UNION ALL SELECT 2, country, yearnum, foodvalue FROM repaired
    UNION ALL SELECT 3, country, yearnum, foodvalue FROM net
    UNION ALL SELECT 4, country, yearnum, foodvalue FROM latest
    UNION ALL SELECT 5, coalesce(later, country), yearnum, foodvalue FROM latest LEFT JOIN present USING (country)
)
SELECT country, yearnum,
       round(sum(if(step = 0, foodvalue, 0)), 2) AS silver_total,
       round(sum(if(step = 1, foodvalue, 0)), 2) AS revised_total,
       round(sum(if(step = 2, foodvalue, 0)), 2) AS repaired_total,
       round(sum(if(step = 3, foodvalue, 0)), 2) AS net_total,
       round(sum(if(step = 4, foodvalue, 0)), 2) AS latest_total,
       round(sum(if(step = 5, foodvalue, 0)), 2) AS corrected_total
FROM steps GROUP BY country, yearnum
