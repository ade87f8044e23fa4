-- uses: enriched_checkouts
WITH agg AS (
    SELECT product_id, count(*) AS checkouts, CAST(sum(total_amount) AS DECIMAL(16,2)) AS revenue
    FROM per_checkout GROUP BY product_id HAVING sum(total_amount) IS NOT NULL
)
SELECT a.product_id, p.category, a.checkouts, a.revenue
FROM agg a JOIN products p USING (product_id)
ORDER BY revenue DESC, product_id ASC LIMIT 10
