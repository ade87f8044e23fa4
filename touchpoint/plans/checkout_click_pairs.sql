-- uses: enriched_checkouts
SELECT f.checkout_id, f.user_id, f.checkout_timestamp, cl.click_id,
       min(cl.source) AS source, min(cl.click_timestamp) AS click_timestamp
FROM firsts f
LEFT JOIN ad_clicks cl
  ON cl.user_id = f.user_id
 AND f.checkout_timestamp BETWEEN cl.click_timestamp AND cl.click_timestamp + INTERVAL 1 HOUR
GROUP BY f.checkout_id, f.user_id, f.checkout_timestamp, cl.click_id
