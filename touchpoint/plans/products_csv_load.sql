WITH lines AS (
    SELECT DISTINCT file_name, line_number, regexp_replace(line, '\r$', '') AS text
    FROM dimension_csv WHERE starts_with(file_name, 'Products') AND line_number <> 1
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
    SELECT text, v[1] AS product_id, v[2] AS product_name, v[3] AS category, v[4] AS brand, v[5] AS price,
           v[6] AS commission_rate
    FROM fields
    WHERE n = 6 AND v[1] IS NOT NULL AND v[1] <> ''
      AND coalesce(length(v[1]), 0) <= 355 AND coalesce(length(v[2]), 0) <= 355
      AND coalesce(length(v[3]), 0) <= 355 AND coalesce(length(v[4]), 0) <= 355
      AND (v[5] IS NULL OR regexp_full_match(v[5], '[+-]?[0-9]+(\.[0-9]+)?'))
      AND (v[6] IS NULL OR regexp_full_match(v[6], '[+-]?[0-9]+(\.[0-9]+)?'))
),
agreed AS (SELECT product_id FROM accepted GROUP BY product_id HAVING count(DISTINCT text) = 1),
loaded AS (
    SELECT DISTINCT a.product_id, product_name, category, brand,
           CASE WHEN abs(round(TRY_CAST(price AS DECIMAL(38,18)), 2)) <= 9999.99
                THEN CAST(round(TRY_CAST(price AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) END AS price,
           CASE WHEN abs(round(TRY_CAST(commission_rate AS DECIMAL(38,18)), 2)) <= 9999.99
                THEN CAST(round(TRY_CAST(commission_rate AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) END AS commission_rate
    FROM accepted a JOIN agreed USING (product_id)
)
SELECT * FROM loaded
