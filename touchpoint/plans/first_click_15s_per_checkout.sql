-- uses: enriched_checkouts
-- lookback: 15 SECOND
SELECT * FROM per_checkout
