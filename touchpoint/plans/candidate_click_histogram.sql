-- uses: enriched_checkouts
WITH pairs AS (
    SELECT DISTINCT f.checkout_id, cl.click_id, cl.click_timestamp
    FROM firsts f
    LEFT JOIN ad_clicks cl
      ON cl.user_id = f.user_id
     AND f.checkout_timestamp BETWEEN cl.click_timestamp AND cl.click_timestamp + INTERVAL 1 HOUR
),
counts AS (
    SELECT checkout_id, count(DISTINCT click_id) AS candidates,
           min(click_timestamp) AS first_ts
    FROM pairs GROUP BY checkout_id
),
ties AS (
    SELECT p.checkout_id, count(DISTINCT p.click_id) AS at_first
    FROM pairs p JOIN counts c ON p.checkout_id = c.checkout_id AND p.click_timestamp = c.first_ts
    GROUP BY p.checkout_id
)
SELECT candidates, count(*) AS checkouts,
       count(*) FILTER (WHERE coalesce(at_first, 0) >= 2) AS tied_first
FROM counts LEFT JOIN ties USING (checkout_id)
GROUP BY candidates
