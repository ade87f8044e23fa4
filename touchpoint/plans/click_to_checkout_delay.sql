-- uses: enriched_checkouts
WITH d AS (
    SELECT source, (epoch_us(checkout_timestamp) - epoch_us(click_timestamp)) / 1e6 AS delay
    FROM per_checkout WHERE click_timestamp IS NOT NULL
)
SELECT source, count(*) AS credited, min(delay) AS min_delay,
       quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay
FROM d GROUP BY source
