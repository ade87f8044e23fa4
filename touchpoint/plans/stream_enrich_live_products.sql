WITH rows AS (
    SELECT c.checkout_id, c.ingested_at, c.product_id, u.gender, c.quantity, c.discount,
           p.price AS base_price, p.commission_rate AS base_rate, p.category AS base_category
    FROM checkouts c JOIN users u ON c.user_id = u.user_id JOIN products p ON c.product_id = p.product_id
),
valued AS (
    SELECT r.*,
        coalesce((SELECT arg_max(x.price, x.updated_at) FROM product_updates x
                  WHERE x.product_id = r.product_id AND x.updated_at <= r.ingested_at AND x.price IS NOT NULL),
                 base_price) AS price,
        coalesce((SELECT arg_max(x.commission_rate, x.updated_at) FROM product_updates x
                  WHERE x.product_id = r.product_id AND x.updated_at <= r.ingested_at AND x.commission_rate IS NOT NULL),
                 base_rate) AS commission_rate,
        coalesce((SELECT arg_max(x.category, x.updated_at) FROM product_updates x
                  WHERE x.product_id = r.product_id AND x.updated_at <= r.ingested_at AND x.category IS NOT NULL),
                 base_category) AS category
    FROM rows r
)
SELECT checkout_id, ingested_at, product_id, gender, price, commission_rate, category,
       CAST(CASE WHEN abs(round(price * quantity * discount, 2)) <= 9999.99
                 THEN round(price * quantity * discount, 2) END AS DECIMAL(6,2)) AS total_amount
FROM valued
