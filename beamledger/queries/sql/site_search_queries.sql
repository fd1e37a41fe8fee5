-- The key and the three search queries of every site.
WITH sites AS (
    SELECT country, facility, coalesce(top_city, '') AS city,
           regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS place,
           unnest([1, 2, 3]) AS query_no,
           unnest(['radiopharmacy', 'cyclotron', 'PET radiopharmaceuticals']) AS topic
    FROM site_profiles
)
SELECT country, facility, query_no, sha256(concat_ws('|', place, facility, city))[:16] AS site_key,
       concat_ws(' ', '"' || facility || '"', topic, city, place) AS query_text
FROM sites
