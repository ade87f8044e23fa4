-- uses: enriched_checkouts
SELECT CAST(checkout_timestamp AS DATE) AS checkout_date, category, count(*) AS checkouts,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(16,2)) AS revenue, CAST(sum(profit) AS DECIMAL(16,2)) AS profit
FROM per_checkout WHERE checkout_timestamp IS NOT NULL GROUP BY 1, 2
