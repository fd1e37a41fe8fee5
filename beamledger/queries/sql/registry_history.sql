-- The unbroken runs of crawls during which each entry was listed.
SELECT fingerprint, first_crawl, unnest(state, recursive := true) FROM history_by_load WHERE next_day IS NULL
