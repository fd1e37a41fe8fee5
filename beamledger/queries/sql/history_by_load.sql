-- The whole history as it stands after each day of arrivals, every time from scratch.
WITH arrivals AS (
    SELECT page_id, row_no, crawl_no, make_timestamp(epoch_us(received_at))::DATE AS day FROM scraped_rows
), loads AS (
    SELECT day AS load_day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT day FROM arrivals)
), known_crawls AS (
    SELECT *, row_number() OVER (PARTITION BY load_day ORDER BY crawl_no) AS place,
           crawl_no = max(crawl_no) OVER (PARTITION BY load_day) AS is_last
    FROM loads JOIN (SELECT crawl_no, min(day) AS first_day FROM arrivals GROUP BY crawl_no) ON first_day <= load_day
), known_entries AS (
    SELECT load_day, next_day, crawl_no, place, is_last, fingerprint, arg_min(fields, (page_id, row_no)) AS fields,
           place - row_number() OVER (PARTITION BY load_day, fingerprint ORDER BY crawl_no) AS run
    FROM listed_entries JOIN arrivals USING (page_id, row_no, crawl_no) JOIN known_crawls USING (crawl_no)
    WHERE day <= load_day
    GROUP BY load_day, next_day, crawl_no, place, is_last, fingerprint
)
SELECT load_day, next_day, fingerprint, min(crawl_no) AS first_crawl,
       {'last_crawl': max(crawl_no), 'crawls': count(*)::INT, 'is_current': bool_or(is_last),
        'fields': arg_min(fields, crawl_no)} AS state
FROM known_entries
GROUP BY load_day, next_day, fingerprint, run
