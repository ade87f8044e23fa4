-- uses: enriched_checkouts
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY checkout_timestamp, checkout_id) AS k,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM per_checkout WHERE checkout_timestamp IS NOT NULL
)
SELECT user_id, checkout_id AS first_checkout_id, checkout_timestamp AS first_checkout_timestamp,
       source AS first_source, n AS checkouts
FROM r WHERE k = 1
