-- uses: enriched_checkouts
-- The as-coded ranking: candidate pairs ranked per clicking user; all
-- clickless pairs share one group.
WITH pairs AS (
    SELECT f.*, cl.user_id AS click_user, cl.source, cl.click_timestamp, cl.click_id
    FROM firsts f
    LEFT JOIN ad_clicks cl
      ON cl.user_id = f.user_id
     AND f.checkout_timestamp BETWEEN cl.click_timestamp AND cl.click_timestamp + INTERVAL 1 HOUR
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY click_user
        ORDER BY click_timestamp NULLS FIRST, checkout_timestamp NULLS FIRST,
                 checkout_id NULLS FIRST, click_id NULLS FIRST) AS rk
    FROM pairs
),
kept AS (
    SELECT *, price * quantity * discount AS amt,
           (price * quantity * discount - shipping_cost) * commission_rate AS prof
    FROM ranked WHERE rk = 1
)
SELECT checkout_id, user_id, product_id, quantity,
       CAST(CASE WHEN abs(round(amt, 2)) <= 9999.99 THEN round(amt, 2) END AS DECIMAL(6,2)) AS total_amount,
       payment_method, payment_status, payment_description, gender, category,
       CAST(CASE WHEN abs(round(prof, 2)) <= 9999.99 THEN round(prof, 2) END AS DECIMAL(6,2)) AS profit,
       source, checkout_timestamp, click_timestamp
FROM kept
