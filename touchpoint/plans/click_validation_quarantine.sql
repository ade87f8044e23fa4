WITH c AS (
    SELECT c.*, u.user_id IS NOT NULL AS uk FROM ad_clicks c LEFT JOIN users u ON c.user_id = u.user_id
)
SELECT DISTINCT click_id, 'missing_field' AS rule FROM c WHERE user_id IS NULL OR click_timestamp IS NULL
UNION SELECT click_id, 'unknown_user' FROM c WHERE user_id IS NOT NULL AND NOT uk
UNION SELECT click_id, 'too_long' FROM c WHERE length(user_id) > 255 OR length(source) > 255
