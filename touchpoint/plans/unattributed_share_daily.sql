-- uses: enriched_checkouts
SELECT CAST(checkout_timestamp AS DATE) AS checkout_date, count(*) AS checkouts,
       count(click_timestamp) AS with_click, count(*) - count(click_timestamp) AS without_click,
       count(click_timestamp)::DOUBLE / count(*) AS share_with_click
FROM per_checkout WHERE checkout_timestamp IS NOT NULL GROUP BY 1
