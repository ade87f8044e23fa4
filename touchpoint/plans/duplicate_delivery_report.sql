WITH ev AS (
    SELECT 'ad_clicks' AS table_name, click_id AS id, ingested_at FROM ad_clicks
    UNION ALL SELECT 'checkouts', checkout_id, ingested_at FROM checkouts
),
firsts AS (SELECT table_name, id, min(ingested_at) AS first_at FROM ev GROUP BY 1, 2),
pairs AS (SELECT DISTINCT table_name, id, ingested_at FROM ev)
SELECT d.table_name, d.ingest_date, d.rows, d.distinct_ids, d.rows - p.n_pairs AS exact_repeats, p.redeliveries
FROM (SELECT table_name, CAST(ingested_at AS DATE) AS ingest_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids
      FROM ev GROUP BY 1, 2) d
JOIN (SELECT p.table_name, CAST(p.ingested_at AS DATE) AS ingest_date, count(*) AS n_pairs,
             count(*) FILTER (WHERE p.ingested_at > f.first_at) AS redeliveries
      FROM pairs p JOIN firsts f USING (table_name, id) GROUP BY 1, 2) p
USING (table_name, ingest_date)
