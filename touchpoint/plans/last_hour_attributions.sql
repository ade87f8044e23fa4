SELECT checkout_id, user_id, product_id, quantity, total_amount, payment_method, payment_status,
       payment_description, gender, category, profit, source, checkout_timestamp, click_timestamp
FROM attribution_store WHERE checkout_timestamp >= TIMESTAMPTZ '2024-03-30 11:00:00+00'
