-- The first five distinct links from each site's searches.
WITH newest AS (
    SELECT query_text, organic[:5] AS organic
    FROM search_replies
    WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY searched_at DESC, search_id DESC) = 1
), results AS (
    SELECT country, facility, query_no, unnest(organic) AS hit, generate_subscripts(organic, 1) AS place
    FROM site_search_queries
    JOIN newest USING (query_text)
), first_mentions AS (
    SELECT *
    FROM results
    WHERE hit.link != ''
    QUALIFY row_number() OVER (PARTITION BY country, facility, hit.link ORDER BY query_no, place) = 1
)
SELECT country, facility, (row_number() OVER (PARTITION BY country, facility ORDER BY query_no, place))::INT AS rank,
       query_no, hit.link AS link, hit.title AS title, hit.snippet AS snippet
FROM first_mentions
QUALIFY rank <= 5
