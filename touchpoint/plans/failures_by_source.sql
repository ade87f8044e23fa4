SELECT source, count(*) AS checkouts,
       count(*) FILTER (WHERE payment_description IS NOT NULL AND payment_description <> 'None') AS failed,
       (count(*) FILTER (WHERE payment_description IS NOT NULL AND payment_description <> 'None'))::DOUBLE / count(*) AS failed_share
FROM attribution_store WHERE checkout_timestamp >= TIMESTAMPTZ '2024-03-30 11:00:00+00' GROUP BY source
