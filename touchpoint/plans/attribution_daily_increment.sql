-- uses: enriched_checkouts
SELECT * FROM per_checkout
WHERE checkout_timestamp >= TIMESTAMPTZ '2024-03-15 00:00:00+00'
  AND checkout_timestamp <  TIMESTAMPTZ '2024-03-16 00:00:00+00'
