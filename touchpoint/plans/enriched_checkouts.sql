-- Enriched checkouts: known user and product, first arrival per checkout_id.
-- Shared prefix of the attribution reference queries (see sqlref.py).
enriched AS (
    SELECT c.*, u.gender, p.category, p.price, p.commission_rate
    FROM {checkouts} c
    JOIN users u ON c.user_id = u.user_id
    JOIN products p ON c.product_id = p.product_id
),
firsts AS (
    SELECT * FROM enriched
    QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY ingested_at) = 1
),
credited AS (
    SELECT f.*, cl.source, cl.click_timestamp, cl.click_id,
           row_number() OVER (PARTITION BY f.checkout_id
                              ORDER BY cl.click_timestamp NULLS LAST, cl.click_id NULLS LAST, cl.source) AS rn
    FROM firsts f
    LEFT JOIN {clicks} cl
      ON cl.user_id = f.user_id
     AND f.checkout_timestamp BETWEEN cl.click_timestamp AND cl.click_timestamp + INTERVAL {lookback}
),
amounts AS (
    SELECT *, price * quantity * discount AS amt,
           (price * quantity * discount - shipping_cost) * commission_rate AS prof
    FROM credited WHERE rn = 1
),
per_checkout AS (
    SELECT checkout_id, user_id, product_id, quantity,
           CAST(CASE WHEN abs(round(amt, 2)) <= 9999.99 THEN round(amt, 2) END AS DECIMAL(6,2)) AS total_amount,
           payment_method, payment_status, payment_description, gender, category,
           CAST(CASE WHEN abs(round(prof, 2)) <= 9999.99 THEN round(prof, 2) END AS DECIMAL(6,2)) AS profit,
           source, checkout_timestamp, click_timestamp
    FROM amounts
)
