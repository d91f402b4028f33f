-- Figures and revisions are read by the same rules, so they are typed together.
typed_rows AS (
    SELECT * REPLACE (
        trim(commodity, ' ') AS commodity,
        trim(upper(country), ' ') AS country,
        try_cast(trunc(try_cast(yearnum AS DOUBLE)) AS INTEGER) AS yearnum,
        try_cast(foodvalue AS DOUBLE) AS foodvalue
    )
    FROM (SELECT * FROM import_facts UNION ALL BY NAME SELECT * FROM import_revisions)
),
checked_rows AS (
    SELECT *, coalesce(
        yearnum IS NOT NULL AND NOT isnan(foodvalue)
        AND country NOT IN ('WORLD', 'WORLD (QUANTITY)', 'REST OF WORLD'), false
    ) AS usable
    FROM typed_rows
),
typed_facts AS (
    SELECT * EXCLUDE (revision_id, change_kind, revised_at) FROM checked_rows WHERE revision_id IS NULL
),
figures AS (SELECT * EXCLUDE (usable) FROM typed_facts WHERE usable),
silver AS (SELECT * FROM figures WHERE uom = 'Million $'),
country_totals AS (SELECT country, round(sum(foodvalue), 2) AS total FROM silver GROUP BY country),
series_totals AS (
    SELECT commodity, country, yearnum, round(sum(foodvalue), 2) AS total
    FROM silver WHERE commodity IS NOT NULL GROUP BY ALL
),
revisions AS (
    SELECT DISTINCT *, coalesce(usable AND uom = 'Million $' AND change_kind <> 'delete', false) AS adds_row
    FROM checked_rows WHERE revision_id IS NOT NULL
),
revised_silver AS (
    SELECT record_id, commodity, country, uom, category, yearnum, foodvalue, NULL::BIGINT AS revision_id
    FROM silver ANTI JOIN revisions USING (record_id)
    UNION ALL
    SELECT record_id, commodity, country, uom, category, yearnum, foodvalue, revision_id
    FROM revisions
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) = 1 AND adds_row
)
