SELECT CAST(total_amount AS DOUBLE) AS revenue, CAST(profit AS DOUBLE) AS profit, checkout_timestamp
FROM attribution_store WHERE checkout_timestamp >= TIMESTAMPTZ '2024-03-30 11:00:00+00'
