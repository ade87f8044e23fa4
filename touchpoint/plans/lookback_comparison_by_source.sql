-- uses: enriched_checkouts
WITH short AS (
    SELECT f.checkout_id, cl.source, cl.click_timestamp
    FROM firsts f
    JOIN ad_clicks cl
      ON cl.user_id = f.user_id
     AND f.checkout_timestamp BETWEEN cl.click_timestamp AND cl.click_timestamp + INTERVAL 15 SECOND
    QUALIFY row_number() OVER (PARTITION BY f.checkout_id ORDER BY cl.click_timestamp, cl.click_id, cl.source) = 1
),
a AS (SELECT source, count(*) AS n FROM per_checkout WHERE click_timestamp IS NOT NULL GROUP BY source),
b AS (SELECT source, count(*) AS n FROM short GROUP BY source)
SELECT coalesce(a.source, b.source) AS source, coalesce(a.n, 0) AS credited_1h, coalesce(b.n, 0) AS credited_15s
FROM a FULL OUTER JOIN b ON a.source IS NOT DISTINCT FROM b.source
WHERE coalesce(a.source, b.source) IS NOT NULL
