WITH releases AS (SELECT DISTINCT release_date AS as_of FROM typed_rows),
winners AS (
    SELECT * FROM releases JOIN revisions ON release_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, record_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
states AS (
    SELECT as_of, yearnum, category, foodvalue
    FROM (FROM releases JOIN silver ON release_date <= as_of) ANTI JOIN winners USING (as_of, record_id)
    UNION ALL
    SELECT as_of, yearnum, category, foodvalue FROM winners WHERE adds_row
)
SELECT as_of, yearnum, category, count(*) AS fact_rows, round(sum(foodvalue), 2) AS yearlyvalue_millionusd
FROM states GROUP BY ALL
