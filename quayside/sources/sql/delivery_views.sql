-- Files are decoded from their hex digits: each match is a UTF-8 sequence, the start of one, or a stray byte.
file_texts AS (
    SELECT file_id, coalesce(CASE
        WHEN charset_name = 'iso-8859-1' THEN
            array_to_string([chr(('0x' || b)::INTEGER) FOR b IN regexp_extract_all(hex(file_bytes), '..')], '')
        ELSE array_to_string([
            CASE WHEN regexp_full_match(s, '([0-7].)+|[CD]...|E.....|F.......') THEN decode(unhex(s))
                 ELSE chr(65533) END
            FOR s IN regexp_extract_all(
                regexp_replace(hex(file_bytes), '^EFBBBF', ''),
                '([0-7].)+|(C[2-9A-F]|D.)[89AB].|(E0[AB]|ED[89]|E[1-9ABCEF][89AB]).([89AB].)?'
                || '|(F0[9AB]|F48|F[1-3][89AB]).([89AB].){0,2}|..'
            )
        ], '')
    END, '') AS content
    FROM import_files
),
file_lines AS (
    SELECT file_id, line_no, raw_line, CASE
        WHEN raw_line <> '' AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] ELSE [] END AS fields
    FROM (
        SELECT file_id, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM file_texts)
    )
),
file_headers AS (
    SELECT file_id, raw_line AS header, [lower(trim(f, ' ')) FOR f IN fields] AS headings
    FROM file_lines WHERE line_no = 1
),
checked_lines AS (
    SELECT *, CASE
        WHEN raw_line = header THEN 'repeated_header'
        WHEN len(fields) = 0 THEN 'bad_quoting'
        WHEN len(fields) < len(headings) THEN 'too_few_fields'
        WHEN len(fields) > len(headings) THEN 'too_many_fields'
    END AS reason
    FROM file_lines JOIN file_headers USING (file_id)
    WHERE line_no > 1 AND raw_line <> ''
),
delivered AS (
    SELECT file_id, fields, headings,
           nullif(fields[list_position(headings, 'commodity')], '') AS commodity,
           nullif(fields[list_position(headings, 'country')], '') AS country,
           nullif(fields[list_position(headings, 'uom')], '') AS uom,
           nullif(fields[list_position(headings, 'category')], '') AS category,
           nullif(fields[list_position(headings, 'yearnum')], '') AS yearnum,
           nullif(fields[list_position(headings, 'foodvalue')], '') AS foodvalue,
           nullif(fields[list_position(headings, 'tariffcode')], '') AS tariffcode
    FROM checked_lines WHERE reason IS NULL
)
