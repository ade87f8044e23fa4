WITH c AS (SELECT gender, count(gender) AS count FROM attribution_store WHERE checkout_timestamp >= TIMESTAMPTZ '2024-03-30 11:00:00+00' GROUP BY gender)
SELECT gender, count, CASE WHEN sum(count) OVER () > 0 THEN 100.0 * count / sum(count) OVER () END AS percent FROM c
