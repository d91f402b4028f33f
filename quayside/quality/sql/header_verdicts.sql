WITH compared AS (
    SELECT file_id, headings, ['commodity', 'country', 'uom', 'category', 'yearnum', 'foodvalue'] AS required,
           [r FOR r IN required IF NOT list_contains(headings, r)] AS missing,
           list_sort(list_distinct([h FOR h IN headings IF NOT list_contains(required, h)])) AS extra
    FROM file_headers
)
SELECT file_id, CASE
    WHEN len(headings) = 0 THEN 'no_header'
    WHEN len(missing) > 0 THEN 'missing_columns'
    WHEN list_unique(headings) < len(headings) THEN 'repeated_columns'
    ELSE 'ok'
END AS status,
coalesce(array_to_string(missing, '|'), '') AS missing_columns,
coalesce(array_to_string(extra, '|'), '') AS extra_columns
FROM compared
