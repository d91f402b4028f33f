WITH unlisted AS (
    SELECT country, count(*) AS fact_rows, round(sum(foodvalue), 2) AS total_millionusd
    FROM silver ANTI JOIN countries USING (country) WHERE country <> '' GROUP BY country
),
-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per character.
distances AS (
    SELECT u.country, c.country AS matched_country, list_distinct(string_split(u.country || c.country, '')) AS letters,
           levenshtein(
               array_to_string([chr(list_position(letters, x)) FOR x IN string_split(u.country, '')], ''),
               array_to_string([chr(list_position(letters, x)) FOR x IN string_split(c.country, '')], '')
           )::INTEGER AS edit_distance
    FROM unlisted u JOIN countries c ON abs(length(u.country) - length(c.country)) <= 2
)
SELECT country, fact_rows, total_millionusd, matched_country, edit_distance
FROM unlisted LEFT JOIN (FROM distances WHERE edit_distance <= 2) USING (country)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY edit_distance, matched_country) = 1
