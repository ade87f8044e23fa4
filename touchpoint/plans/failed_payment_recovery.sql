-- uses: enriched_checkouts
WITH payments AS (
    SELECT *, payment_description = 'None' AS ok FROM per_checkout
    WHERE checkout_timestamp IS NOT NULL AND payment_description IS NOT NULL
),
marked AS (
    SELECT *, lag(ok, 1, true) OVER w AS after_ok, lead(ok) OVER w AS before_ok,
           min(CASE WHEN ok THEN {'t': checkout_timestamp, 'c': checkout_id} END)
               OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
    FROM payments WINDOW w AS (PARTITION BY user_id, product_id ORDER BY checkout_timestamp, checkout_id)
),
runs AS (
    SELECT *, sum((NOT ok AND after_ok)::INT) OVER (PARTITION BY user_id, product_id ORDER BY checkout_timestamp, checkout_id) AS run
    FROM marked
)
SELECT arg_min(checkout_id, {'t': checkout_timestamp, 'c': checkout_id}) AS first_checkout_id, user_id, product_id,
       min(checkout_timestamp) AS first_failed_at, count(*) AS attempts,
       max({'t': checkout_timestamp, 'c': checkout_id, 'd': payment_description}).d AS last_reason,
       max({'t': checkout_timestamp, 'c': checkout_id, 'a': total_amount}).a AS amount,
       min(next_ok).c AS recovered_by, min(next_ok).t AS recovered_at
FROM runs WHERE NOT ok GROUP BY user_id, product_id, run
