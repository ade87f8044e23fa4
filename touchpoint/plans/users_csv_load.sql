WITH lines AS (
    SELECT DISTINCT file_name, line_number, regexp_replace(line, '\r$', '') AS text
    FROM dimension_csv WHERE starts_with(file_name, 'Users') AND line_number <> 1
),
split AS (
    SELECT text, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM lines WHERE text <> ''
),
fields AS (
    -- Quoted fields lose their quotes ('""' inside is one quote); an unquoted empty field is null.
    SELECT text, len(raw) AS n,
           list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                         WHEN x = '' THEN NULL ELSE x END) AS v
    FROM split
),
accepted AS (
    SELECT text, v[1] AS user_id, v[2] AS name, v[3] AS email, v[4] AS gender, v[5] AS birth_day,
           v[6] AS location, v[7] AS phone, v[8] AS registration_date
    FROM fields
    WHERE n = 8 AND v[1] IS NOT NULL AND v[1] <> ''
      AND coalesce(length(v[4]), 0) <= 2
      AND coalesce(length(v[1]), 0) <= 255 AND coalesce(length(v[2]), 0) <= 255 AND coalesce(length(v[3]), 0) <= 255
      AND coalesce(length(v[5]), 0) <= 255 AND coalesce(length(v[6]), 0) <= 255 AND coalesce(length(v[7]), 0) <= 255
      AND coalesce(length(v[8]), 0) <= 255
      AND (v[5] IS NULL OR (regexp_full_match(v[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v[5] AS DATE) IS NOT NULL))
      AND (v[8] IS NOT NULL AND regexp_full_match(v[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v[8] AS DATE) IS NOT NULL
           OR v[8] IS NULL)
),
agreed AS (SELECT user_id FROM accepted GROUP BY user_id HAVING count(DISTINCT text) = 1),
loaded AS (
    SELECT DISTINCT a.user_id, name, email, gender, CAST(birth_day AS DATE) AS birth_day, location, phone,
           CAST(registration_date AS DATE) AS registration_date
    FROM accepted a JOIN agreed USING (user_id)
)
SELECT * FROM loaded
