-- uses: enriched_checkouts
WITH clicks AS (SELECT source, count(DISTINCT click_id) AS clicks FROM ad_clicks GROUP BY source),
credit AS (SELECT source, count(*) AS n FROM per_checkout WHERE click_timestamp IS NOT NULL GROUP BY source)
SELECT c.source, c.clicks, coalesce(k.n, 0) AS credited_checkouts,
       coalesce(k.n, 0)::DOUBLE / c.clicks AS conversion
FROM clicks c LEFT JOIN credit k ON c.source IS NOT DISTINCT FROM k.source
