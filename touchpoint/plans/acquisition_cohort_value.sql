-- uses: enriched_checkouts
WITH first_buys AS (
    SELECT user_id, checkout_timestamp AS first_at, source AS first_source
    FROM per_checkout WHERE checkout_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY checkout_timestamp, checkout_id) = 1
),
cohorts AS (
    SELECT CAST(date_trunc('week', first_at) AS DATE) AS cohort_week, first_source, count(*) AS cohort_users
    FROM first_buys GROUP BY 1, 2
),
buys AS (
    SELECT CAST(date_trunc('week', first_at) AS DATE) AS cohort_week, f.first_source, c.*,
           CAST((epoch_us(checkout_timestamp) - epoch_us(first_at)) // 604800000000 AS INTEGER) AS week_number
    FROM per_checkout c JOIN first_buys f ON c.user_id = f.user_id WHERE checkout_timestamp IS NOT NULL
)
SELECT b.cohort_week, b.first_source, week_number, any_value(cohort_users) AS cohort_users,
       count(DISTINCT user_id) AS buyers, count(*) AS checkouts,
       CAST(sum(total_amount) AS DECIMAL(16,2)) AS revenue, CAST(sum(profit) AS DECIMAL(16,2)) AS profit
FROM buys b JOIN cohorts k ON b.cohort_week = k.cohort_week AND b.first_source IS NOT DISTINCT FROM k.first_source
GROUP BY 1, 2, 3
