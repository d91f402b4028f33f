WITH versions AS (
    SELECT * REPLACE (CASE WHEN change_kind <> 'delete' AND NOT isnan(foodvalue) THEN foodvalue END AS foodvalue)
    FROM revisions
)
SELECT revision_id, record_id, (row_number() OVER in_time)::INTEGER AS version_no,
       revised_at AS valid_from, lead(revised_at) OVER in_time AS valid_to,
       change_kind = 'delete' AS withdrawn, foodvalue, lag(foodvalue) OVER in_time AS previous_value
FROM versions
WINDOW in_time AS (PARTITION BY record_id ORDER BY revised_at, revision_id)
