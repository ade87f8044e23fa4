-- uses: enriched_checkouts
WITH touches AS (
    SELECT c.checkout_id, coalesce(c.total_amount, 0) AS revenue, k.source, k.click_timestamp, k.click_id
    FROM per_checkout c
    JOIN ad_clicks k ON k.user_id = c.user_id
     AND c.checkout_timestamp BETWEEN k.click_timestamp AND k.click_timestamp + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY c.checkout_id, k.click_id ORDER BY k.click_timestamp, k.ingested_at) = 1
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY checkout_id ORDER BY click_timestamp, click_id) AS place,
           count(*) OVER (PARTITION BY checkout_id) AS n
    FROM touches
)
SELECT source, count(*) FILTER (WHERE place = 1) AS first_checkouts, count(*) FILTER (WHERE place = n) AS last_checkouts,
       sum(1.0::DOUBLE / n) AS linear_checkouts,
       CAST(coalesce(sum(revenue) FILTER (WHERE place = 1), 0) AS DECIMAL(16, 2)) AS first_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE place = n), 0) AS DECIMAL(16, 2)) AS last_revenue,
       sum(revenue::DOUBLE / n) AS linear_revenue
FROM placed GROUP BY source
