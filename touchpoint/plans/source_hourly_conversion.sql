-- uses: enriched_checkouts
WITH clicks AS (SELECT date_trunc('hour', click_timestamp) AS hour_start, source,
                       count(DISTINCT click_id) AS clicks
                FROM ad_clicks GROUP BY 1, 2),
credit AS (SELECT date_trunc('hour', click_timestamp) AS hour_start, source, count(*) AS n
           FROM per_checkout WHERE click_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT c.hour_start, c.source, c.clicks, coalesce(k.n, 0) AS credited_checkouts,
       coalesce(k.n, 0)::DOUBLE / c.clicks AS conversion
FROM clicks c LEFT JOIN credit k
  ON c.hour_start IS NOT DISTINCT FROM k.hour_start AND c.source IS NOT DISTINCT FROM k.source
