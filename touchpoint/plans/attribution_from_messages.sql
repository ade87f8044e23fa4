-- uses: decoded_messages
-- uses: enriched_checkouts
-- inputs: msg_checkouts_ordered msg_clicks
-- prelude:
-- body:
SELECT * FROM per_checkout
