WITH events AS (
    SELECT user_id, click_timestamp AS t, click_id, source FROM ad_clicks
    QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY ingested_at) = 1
    UNION ALL
    SELECT user_id, checkout_timestamp, NULL, NULL FROM checkouts
    QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY ingested_at) = 1
),
gaps AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 1 HOUR, true) AS opens
    FROM events WHERE user_id IS NOT NULL AND t IS NOT NULL
),
visits AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM gaps),
firsts AS (
    SELECT user_id, visit, source FROM visits WHERE click_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, visit ORDER BY t, click_id) = 1
)
SELECT v.user_id, min(t) AS session_start, max(t) AS session_end, count(click_id) AS clicks,
       count(*) - count(click_id) AS checkouts, any_value(f.source) AS first_source
FROM visits v LEFT JOIN firsts f ON v.user_id = f.user_id AND v.visit = f.visit
GROUP BY v.user_id, v.visit
