SELECT gender, count(gender) AS count FROM attribution_store WHERE checkout_timestamp >= TIMESTAMPTZ '2024-03-30 11:00:00+00' GROUP BY gender
