SELECT payment_description, count(payment_description) AS count FROM attribution_store
WHERE checkout_timestamp >= TIMESTAMPTZ '2024-03-30 11:00:00+00' AND payment_description IS NOT NULL AND payment_description <> 'None'
GROUP BY payment_description ORDER BY count DESC, payment_description ASC
