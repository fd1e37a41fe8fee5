-- The plain text of every fetched page.
WITH texts AS (
    SELECT fetch_id, url,
           html.regexp_replace('(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>', ' ', 'g')
               .regexp_replace('(?i)<br[\t-\r\x85\pZ]*/?>|</p[\t-\r\x85\pZ]*>', ' ', 'g')
               .regexp_replace('<[^>]*>', ' ', 'g')
               .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g')
               .trim(' ') AS plain
    FROM site_pages
    WHERE http_status < 400 AND html IS NOT NULL
)
SELECT fetch_id, url, length(plain)::INT AS full_length, left(plain, 6000) AS text
FROM texts
