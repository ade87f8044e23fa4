WITH u AS (
    SELECT 'users' AS table_name, user_id AS key_value, col AS column_name, val, lim FROM (
        SELECT user_id, unnest(['user_id', 'name', 'email', 'gender', 'location', 'phone']) AS col,
               unnest([user_id, name, email, gender, location, phone]) AS val,
               unnest([255, 255, 255, 2, 255, 255]) AS lim
        FROM users)
),
p AS (
    SELECT 'products' AS table_name, product_id AS key_value, col AS column_name, val, lim FROM (
        SELECT product_id, unnest(['product_id', 'product_name', 'category', 'brand']) AS col,
               unnest([product_id, product_name, category, brand]) AS val, 355 AS lim
        FROM products)
)
SELECT DISTINCT table_name, key_value, column_name, 'too_long' AS rule
FROM (SELECT * FROM u UNION ALL SELECT * FROM p) WHERE length(val) > lim
UNION SELECT 'users', NULL, 'user_id', 'null_key' FROM users WHERE user_id IS NULL
UNION SELECT 'products', NULL, 'product_id', 'null_key' FROM products WHERE product_id IS NULL
UNION SELECT 'users', user_id, 'user_id', 'duplicate_key' FROM users WHERE user_id IS NOT NULL
      GROUP BY user_id HAVING count(*) > 1
UNION SELECT 'products', product_id, 'product_id', 'duplicate_key' FROM products WHERE product_id IS NOT NULL
      GROUP BY product_id HAVING count(*) > 1
