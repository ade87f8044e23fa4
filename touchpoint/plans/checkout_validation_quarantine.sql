WITH c AS (
    SELECT c.*, u.user_id IS NOT NULL AS uk, p.product_id IS NOT NULL AS pk
    FROM checkouts c
    LEFT JOIN users u ON c.user_id = u.user_id
    LEFT JOIN products p ON c.product_id = p.product_id
)
SELECT DISTINCT checkout_id, 'missing_field' AS rule FROM c
 WHERE user_id IS NULL OR product_id IS NULL OR checkout_timestamp IS NULL
UNION SELECT checkout_id, 'unknown_user' FROM c WHERE user_id IS NOT NULL AND NOT uk
UNION SELECT checkout_id, 'unknown_product' FROM c WHERE product_id IS NOT NULL AND NOT pk
UNION SELECT checkout_id, 'bad_quantity' FROM c WHERE quantity IS NULL OR quantity < 1
UNION SELECT checkout_id, 'too_long' FROM c
 WHERE length(checkout_id) > 255 OR length(user_id) > 255 OR length(product_id) > 255
    OR length(payment_method) > 255 OR length(payment_status) > 255 OR length(payment_description) > 255
