WITH hours AS (
    SELECT date_trunc('hour', ingested_at) AS batch_hour, max(checkout_timestamp) AS kmax FROM checkouts GROUP BY 1
),
wm AS (
    SELECT batch_hour,
           max(kmax) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 SECOND AS watermark
    FROM hours
),
ok AS (
    SELECT c.* FROM checkouts c JOIN wm w ON date_trunc('hour', c.ingested_at) = w.batch_hour
    WHERE c.checkout_timestamp IS NOT NULL AND (w.watermark IS NULL OR c.checkout_timestamp >= w.watermark)
)
SELECT checkout_id, user_id, product_id, quantity, shipping_cost, discount, payment_method, payment_status,
       payment_description, shipping_address, checkout_timestamp, ingested_at
FROM ok QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY ingested_at) = 1
