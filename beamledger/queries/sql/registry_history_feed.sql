-- The difference between the history before and after each day of arrivals.
WITH earlier AS (
    SELECT next_day AS load_day, fingerprint, first_crawl, state FROM history_by_load WHERE next_day IS NOT NULL
)
SELECT load_day, fingerprint, first_crawl,
       CASE WHEN earlier.state IS NULL THEN 'inserted' WHEN later.state IS NULL THEN 'deleted' ELSE 'updated' END
           AS change,
       unnest(coalesce(later.state, earlier.state), recursive := true)
FROM earlier FULL JOIN history_by_load later USING (load_day, fingerprint, first_crawl)
WHERE earlier.state IS DISTINCT FROM later.state
