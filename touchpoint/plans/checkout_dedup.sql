SELECT checkout_id, user_id, product_id, quantity, shipping_cost, discount, payment_method, payment_status,
       payment_description, shipping_address, checkout_timestamp, ingested_at
FROM checkouts QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY ingested_at) = 1
