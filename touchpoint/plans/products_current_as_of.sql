WITH upto AS (
    SELECT * FROM product_updates WHERE updated_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
latest AS (
    SELECT product_id,
           arg_max(price, updated_at) FILTER (WHERE price IS NOT NULL) AS price,
           arg_max(commission_rate, updated_at) FILTER (WHERE commission_rate IS NOT NULL) AS commission_rate,
           arg_max(category, updated_at) FILTER (WHERE category IS NOT NULL) AS category
    FROM upto GROUP BY product_id
)
SELECT p.product_id, p.product_name, coalesce(l.category, p.category) AS category, p.brand,
       coalesce(l.price, p.price) AS price, coalesce(l.commission_rate, p.commission_rate) AS commission_rate
FROM products p LEFT JOIN latest l USING (product_id)
