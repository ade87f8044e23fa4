WITH labelled AS (
    SELECT 'source' AS report, source AS label, checkout_timestamp AS t FROM attribution_store
    UNION ALL SELECT 'category', category, checkout_timestamp FROM attribution_store
    UNION ALL SELECT 'gender', gender, checkout_timestamp FROM attribution_store
    UNION ALL SELECT 'failure', payment_description, checkout_timestamp FROM attribution_store WHERE payment_description <> 'None'
),
rows AS (SELECT * FROM labelled WHERE label IS NOT NULL AND t IS NOT NULL),
instants AS (
    SELECT DISTINCT report, label, t FROM rows
    UNION SELECT DISTINCT report, label, date_trunc('day', t + INTERVAL 1 HOUR) FROM rows
     WHERE date_trunc('day', t + INTERVAL 1 HOUR) > t
),
counts AS (
    SELECT i.report, i.label, i.t, count(*) AS n
    FROM instants i JOIN rows r ON r.report = i.report AND r.label = i.label AND r.t BETWEEN i.t - INTERVAL 1 HOUR AND i.t
    GROUP BY ALL
)
SELECT CAST(t AS DATE) AS day, report, label, n AS peak, t AS peak_at FROM counts
QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE), report, label ORDER BY n DESC, t) = 1
