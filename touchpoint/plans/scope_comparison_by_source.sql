-- uses: enriched_checkouts
WITH pairs AS (
    SELECT f.checkout_id, f.checkout_timestamp, cl.user_id AS click_user, cl.source, cl.click_timestamp, cl.click_id
    FROM firsts f
    LEFT JOIN ad_clicks cl
      ON cl.user_id = f.user_id
     AND f.checkout_timestamp BETWEEN cl.click_timestamp AND cl.click_timestamp + INTERVAL 1 HOUR
),
per_user AS (
    SELECT source FROM pairs
    QUALIFY row_number() OVER (PARTITION BY click_user ORDER BY click_timestamp NULLS FIRST,
        checkout_timestamp NULLS FIRST, checkout_id NULLS FIRST, click_id NULLS FIRST) = 1
),
a AS (SELECT source, count(*) AS n FROM per_checkout GROUP BY source),
b AS (SELECT source, count(*) AS n FROM per_user GROUP BY source)
SELECT coalesce(a.source, b.source) AS source, coalesce(a.n, 0) AS checkouts_per_checkout,
       coalesce(b.n, 0) AS checkouts_per_user
FROM a FULL OUTER JOIN b ON a.source IS NOT DISTINCT FROM b.source
