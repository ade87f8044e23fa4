WITH hours AS (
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
)
SELECT 'clicks' AS stream, click_id AS event_id, user_id, click_timestamp AS event_time, ingested_at, watermark
FROM ad_clicks JOIN wm ON date_trunc('hour', ingested_at) = batch_hour WHERE click_timestamp < watermark
UNION ALL
SELECT 'checkouts', checkout_id, user_id, checkout_timestamp, ingested_at, watermark
FROM checkouts JOIN wm ON date_trunc('hour', ingested_at) = batch_hour WHERE checkout_timestamp < watermark
