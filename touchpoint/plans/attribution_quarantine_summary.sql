SELECT CAST(c.checkout_timestamp AS DATE) AS checkout_date, count(*) AS arrivals,
       count(*) FILTER (WHERE NOT uk) AS unknown_user,
       count(*) FILTER (WHERE NOT pk) AS unknown_product,
       count(*) FILTER (WHERE NOT (uk AND pk)) AS dropped,
       count(*) FILTER (WHERE uk AND pk) AS enriched
FROM (SELECT checkout_timestamp,
             EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.user_id) AS uk,
             EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) AS pk
      FROM checkouts c) c
GROUP BY 1
