-- uses: enriched_checkouts
SELECT payment_method, count(*) AS checkouts,
       count(*) FILTER (WHERE payment_status = 'Failed') AS failed,
       (count(*) FILTER (WHERE payment_status = 'Failed'))::DOUBLE / count(*) AS failure_rate
FROM firsts GROUP BY payment_method
