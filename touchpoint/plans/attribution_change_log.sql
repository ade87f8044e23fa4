-- uses: enriched_checkouts
WITH steps AS (
    SELECT f.checkout_id, greatest(date_trunc('hour', f.ingested_at), date_trunc('hour', cl.ingested_at)) AS hour,
           cl.click_timestamp, cl.click_id, cl.source
    FROM firsts f JOIN ad_clicks cl
      ON cl.user_id = f.user_id
     AND f.checkout_timestamp BETWEEN cl.click_timestamp AND cl.click_timestamp + INTERVAL 1 HOUR
    UNION ALL
    SELECT checkout_id, date_trunc('hour', ingested_at), NULL, NULL, NULL FROM firsts
),
versions AS (
    SELECT h.checkout_id, h.hour, s.source, s.click_timestamp
    FROM (SELECT DISTINCT checkout_id, hour FROM steps) h
    JOIN steps s ON s.checkout_id = h.checkout_id AND s.hour <= h.hour
    QUALIFY row_number() OVER (PARTITION BY h.checkout_id, h.hour
                               ORDER BY s.click_timestamp NULLS LAST, s.click_id NULLS LAST, s.source) = 1
),
changes AS (
    SELECT *, CASE WHEN lag(hour) OVER w IS NULL THEN 'insert'
                   WHEN source IS DISTINCT FROM lag(source) OVER w
                     OR click_timestamp IS DISTINCT FROM lag(click_timestamp) OVER w THEN 'replace' END AS change
    FROM versions WINDOW w AS (PARTITION BY checkout_id ORDER BY hour)
)
SELECT c.hour AS arrival_hour, c.change, p.* REPLACE (c.source AS source, c.click_timestamp AS click_timestamp)
FROM changes c JOIN per_checkout p ON p.checkout_id = c.checkout_id
WHERE c.change IS NOT NULL
