-- uses: enriched_checkouts
SELECT * FROM per_checkout
