-- Delivered lines the users and products loads refuse, with the reason.
WITH u_lines AS (
    SELECT DISTINCT file_name, line_number, line, regexp_replace(line, '\r$', '') AS text
    FROM dimension_csv WHERE starts_with(file_name, 'Users') AND line_number <> 1
),
u_split AS (
    SELECT file_name, line_number, line, text, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM u_lines WHERE text <> ''
),
u_fields AS (
    -- Quoted fields lose their quotes ('""' inside is one quote); an unquoted empty field is null.
    SELECT file_name, line_number, line, text, len(raw) AS n,
           list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                         WHEN x = '' THEN NULL ELSE x END) AS v
    FROM u_split
),
u_checked AS (
    SELECT file_name, line_number, line, text, v[1] AS k,
           CASE WHEN len(string_split(regexp_replace(text, '"([^"]|"")*"', '', 'g'), ',')) <> 8 THEN 'field_count'
                WHEN v[1] IS NULL OR v[1] = '' THEN 'empty_key'
                WHEN coalesce(length(v[4]), 0) > 2 THEN 'gender_too_long'
                WHEN coalesce(length(v[1]), 0) > 255 OR coalesce(length(v[2]), 0) > 255 OR coalesce(length(v[3]), 0) > 255 OR coalesce(length(v[5]), 0) > 255 OR coalesce(length(v[6]), 0) > 255 OR coalesce(length(v[7]), 0) > 255 OR coalesce(length(v[8]), 0) > 255 THEN 'too_long'
                WHEN (v[5] IS NOT NULL AND NOT (regexp_full_match(v[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v[5] AS DATE) IS NOT NULL)) OR (v[8] IS NOT NULL AND NOT (regexp_full_match(v[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v[8] AS DATE) IS NOT NULL)) THEN 'bad_date' END AS reason
    FROM u_fields
),
p_lines AS (
    SELECT DISTINCT file_name, line_number, line, regexp_replace(line, '\r$', '') AS text
    FROM dimension_csv WHERE starts_with(file_name, 'Products') AND line_number <> 1
),
p_split AS (
    SELECT file_name, line_number, line, text, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM p_lines WHERE text <> ''
),
p_fields AS (
    -- Quoted fields lose their quotes ('""' inside is one quote); an unquoted empty field is null.
    SELECT file_name, line_number, line, text, len(raw) AS n,
           list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                         WHEN x = '' THEN NULL ELSE x END) AS v
    FROM p_split
),
p_checked AS (
    SELECT file_name, line_number, line, text, v[1] AS k,
           CASE WHEN len(string_split(regexp_replace(text, '"([^"]|"")*"', '', 'g'), ',')) <> 6 THEN 'field_count'
                WHEN v[1] IS NULL OR v[1] = '' THEN 'empty_key'
                WHEN coalesce(length(v[1]), 0) > 355 OR coalesce(length(v[2]), 0) > 355 OR coalesce(length(v[3]), 0) > 355 OR coalesce(length(v[4]), 0) > 355 THEN 'too_long'
                WHEN (v[5] IS NOT NULL AND NOT regexp_full_match(v[5], '[+-]?[0-9]+(\.[0-9]+)?')) OR (v[6] IS NOT NULL AND NOT regexp_full_match(v[6], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_amount' END AS reason
    FROM p_fields
),
checked AS (SELECT * FROM u_checked UNION ALL SELECT * FROM p_checked),
conflicts AS (
    SELECT file_name, line_number, line, 'conflicting_lines' AS reason
    FROM (SELECT *, count(DISTINCT text) OVER (PARTITION BY starts_with(file_name, 'Users'), k) AS variants
          FROM checked WHERE reason IS NULL)
    WHERE variants > 1
)
SELECT file_name, line_number, line, reason FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT * FROM conflicts
