SELECT checkout_id, user_id, product_id, quantity, CAST(total_amount AS DOUBLE) AS total_amount,
       payment_method, payment_status, payment_description, gender, category,
       CAST(profit AS DOUBLE) AS profit, source, checkout_timestamp, click_timestamp
FROM attribution_store
