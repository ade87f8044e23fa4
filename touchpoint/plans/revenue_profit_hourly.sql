-- uses: enriched_checkouts
SELECT date_trunc('hour', checkout_timestamp) AS hour_start, source, count(*) AS checkouts,
       CAST(sum(total_amount) AS DECIMAL(16,2)) AS revenue, CAST(sum(profit) AS DECIMAL(16,2)) AS profit
FROM per_checkout WHERE checkout_timestamp IS NOT NULL GROUP BY 1, 2
