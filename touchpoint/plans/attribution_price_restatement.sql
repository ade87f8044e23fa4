-- uses: enriched_checkouts
WITH updates AS (SELECT DISTINCT * FROM product_updates),
in_force AS (
    SELECT f.checkout_id, f.quantity, f.discount, f.shipping_cost,
           coalesce(arg_max(u.price, u.updated_at) FILTER (WHERE u.price IS NOT NULL), any_value(f.price)) AS price,
           coalesce(arg_max(u.commission_rate, u.updated_at) FILTER (WHERE u.commission_rate IS NOT NULL), any_value(f.commission_rate)) AS rate,
           coalesce(arg_max(u.category, u.updated_at) FILTER (WHERE u.category IS NOT NULL), any_value(f.category)) AS category
    FROM firsts f LEFT JOIN updates u ON u.product_id = f.product_id AND u.updated_at <= f.ingested_at
    GROUP BY ALL
),
amounts_then AS (
    SELECT *, round(price * quantity * discount, 2) AS amt, round((price * quantity * discount - shipping_cost) * rate, 2) AS prof
    FROM in_force
),
restated AS (
    SELECT checkout_id, category, CAST(CASE WHEN abs(amt) <= 9999.99 THEN amt END AS DECIMAL(6,2)) AS total_amount,
           CAST(CASE WHEN abs(prof) <= 9999.99 THEN prof END AS DECIMAL(6,2)) AS profit
    FROM amounts_then
)
SELECT b.checkout_id, user_id, product_id, quantity, r.total_amount, payment_method, payment_status, payment_description,
       gender, r.category, r.profit, source, checkout_timestamp, click_timestamp,
       b.total_amount AS booked_total_amount, b.profit AS booked_profit, b.category AS booked_category
FROM per_checkout b JOIN restated r ON b.checkout_id = r.checkout_id
WHERE (b.total_amount, b.profit, b.category) IS DISTINCT FROM (r.total_amount, r.profit, r.category)
