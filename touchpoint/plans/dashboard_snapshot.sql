WITH w AS (SELECT * FROM attribution_store WHERE checkout_timestamp >= TIMESTAMPTZ '2024-03-30 11:00:00+00'),
cat AS (SELECT category AS label, count(category) AS count FROM w GROUP BY category
        ORDER BY count DESC, category ASC NULLS LAST LIMIT 10)
SELECT 'source' AS report, source AS label, count(source) AS count FROM w GROUP BY source
UNION ALL SELECT 'category', label, count FROM cat
UNION ALL SELECT 'gender', gender, count(gender) FROM w GROUP BY gender
UNION ALL SELECT 'failure', payment_description, count(payment_description) FROM w
          WHERE payment_description IS NOT NULL AND payment_description <> 'None' GROUP BY payment_description
