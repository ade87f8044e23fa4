SELECT checkout_id, payment_status, payment_description, checkout_timestamp FROM attribution_store
WHERE payment_description IS NOT NULL AND payment_description <> 'None'
