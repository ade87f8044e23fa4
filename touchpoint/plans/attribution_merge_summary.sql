-- uses: enriched_checkouts
WITH fresh AS (
    SELECT checkout_id, user_id, product_id, quantity, CAST(total_amount AS DOUBLE) AS total_amount,
           payment_method, payment_status, payment_description, gender, category,
           CAST(profit AS DOUBLE) AS profit, source, checkout_timestamp, click_timestamp
    FROM per_checkout
),
o AS (
    SELECT CASE WHEN s.checkout_id IS NULL THEN 'inserted'
                WHEN f.checkout_id IS NULL THEN 'kept'
                WHEN s.user_id IS NOT DISTINCT FROM f.user_id AND s.product_id IS NOT DISTINCT FROM f.product_id
                 AND s.quantity IS NOT DISTINCT FROM f.quantity AND s.total_amount IS NOT DISTINCT FROM f.total_amount
                 AND s.payment_method IS NOT DISTINCT FROM f.payment_method
                 AND s.payment_status IS NOT DISTINCT FROM f.payment_status
                 AND s.payment_description IS NOT DISTINCT FROM f.payment_description
                 AND s.gender IS NOT DISTINCT FROM f.gender AND s.category IS NOT DISTINCT FROM f.category
                 AND s.profit IS NOT DISTINCT FROM f.profit AND s.source IS NOT DISTINCT FROM f.source
                 AND s.checkout_timestamp IS NOT DISTINCT FROM f.checkout_timestamp
                 AND s.click_timestamp IS NOT DISTINCT FROM f.click_timestamp THEN 'unchanged'
                ELSE 'changed' END AS outcome
    FROM attribution_store s FULL OUTER JOIN fresh f ON s.checkout_id = f.checkout_id
)
SELECT outcome, count(*) AS keys FROM o GROUP BY outcome
