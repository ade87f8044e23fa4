-- uses: enriched_checkouts
-- inputs: ok_checkouts ok_clicks
-- prelude:
hours AS (
    SELECT batch_hour, max(cmax) AS cmax, max(kmax) AS kmax FROM (
        SELECT date_trunc('hour', ingested_at) AS batch_hour, max(click_timestamp) AS cmax,
               CAST(NULL AS TIMESTAMPTZ) AS kmax FROM ad_clicks GROUP BY 1
        UNION ALL
        SELECT date_trunc('hour', ingested_at), NULL, max(checkout_timestamp) FROM checkouts GROUP BY 1
    ) GROUP BY batch_hour
),
wm AS (
    SELECT batch_hour, CASE WHEN pc IS NOT NULL AND pk IS NOT NULL THEN least(pc, pk) - INTERVAL 15 SECOND END AS watermark
    FROM (SELECT batch_hour,
                 max(cmax) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pc,
                 max(kmax) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pk
          FROM hours)
),
flag_clicks AS (
    SELECT c.*, c.click_timestamp IS NULL AS null_time,
           coalesce(c.click_timestamp < w.watermark, false) AS late
    FROM ad_clicks c JOIN wm w ON date_trunc('hour', c.ingested_at) = w.batch_hour
),
flag_checkouts AS (
    SELECT c.*, c.checkout_timestamp IS NULL AS null_time,
           coalesce(c.checkout_timestamp < w.watermark, false) AS late
    FROM checkouts c JOIN wm w ON date_trunc('hour', c.ingested_at) = w.batch_hour
),
ok_clicks AS (SELECT * EXCLUDE (null_time, late) FROM flag_clicks WHERE NOT null_time AND NOT late),
ok_checkouts AS (SELECT * EXCLUDE (null_time, late) FROM flag_checkouts WHERE NOT null_time AND NOT late),
-- body:
SELECT * FROM per_checkout
