-- The geocode cache rows that come first under their code key or their name key.
WITH keyed AS (
    SELECT *, [lower(regexp_replace(part, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
               FOR part IN [concat(country_iso3, ''), concat(country, ''), concat(city, '')]] AS k
    FROM geocode_cache
)
SELECT * EXCLUDE k,
       k[1] != '' AND k[3] != '' AND entry_seq = min(entry_seq) OVER (PARTITION BY k[1], k[3]) AS first_by_iso3,
       k[2] != '' AND k[3] != '' AND entry_seq = min(entry_seq) OVER (PARTITION BY k[2], k[3]) AS first_by_name
FROM keyed
QUALIFY first_by_iso3 OR first_by_name
