-- The newest usable answer to each resolver and writer request.
WITH attempts AS (
    SELECT *, coalesce(http_status < 400, false) AND body IS NOT NULL AS usable
    FROM service_replies
    WHERE service != 'geocoder'
)
SELECT service, request, reply_id, body, replied_at, count(*) OVER same_request AS calls,
       count(*) FILTER (WHERE NOT usable) OVER same_request AS failed_calls
FROM attempts
WINDOW same_request AS (PARTITION BY service, request)
QUALIFY usable AND row_number() OVER (same_request ORDER BY usable DESC, replied_at DESC, reply_id DESC) = 1
