-- uses: enriched_checkouts
WITH fresh AS (
    SELECT checkout_id, user_id, product_id, quantity, CAST(total_amount AS DOUBLE) AS total_amount,
           payment_method, payment_status, payment_description, gender, category,
           CAST(profit AS DOUBLE) AS profit, source, checkout_timestamp, click_timestamp
    FROM per_checkout
)
SELECT * FROM attribution_store s WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.checkout_id = s.checkout_id)
UNION ALL SELECT * FROM fresh
