-- The country of every row of three tables, resolved by the country list and then by the stored decisions.
WITH named AS (
    SELECT 'registry_raw' AS source_table, row_seq AS row_id, country AS typed FROM registry_raw
    UNION ALL SELECT 'geocode_cache', entry_seq, country FROM geocode_cache
    UNION ALL SELECT 'country_shapes', shape_id, shape_name FROM country_shapes
), looked_up AS (
    SELECT *, regexp_replace(typed, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
           CASE lower(stripped) WHEN 'dubai' THEN 'United Arab Emirates'
                WHEN 'northern ireland' THEN 'United Kingdom' ELSE stripped END AS lookup
    FROM named
), decisions AS (
    SELECT cache_key AS lookup, arg_max(cache_value, entry_seq) AS decided
    FROM cache_entries
    WHERE cache_name = 'country'
    GROUP BY cache_key
), hits AS (
    SELECT text, name_short, iso3,
           list_contains([lower(n) FOR n IN list_concat([iso3, name_short], aliases)], lower(text)) AS by_name
    FROM (SELECT lookup AS text FROM looked_up UNION SELECT decided FROM decisions), country_names
    WHERE by_name OR regexp_matches(lower(text), name_regex)
    QUALIFY by_name = bool_or(by_name) OVER (PARTITION BY text) AND count(*) OVER (PARTITION BY text, by_name) = 1
)
SELECT source_table, row_id, typed, coalesce(direct.name_short, decided, lookup) AS country,
       coalesce(direct.iso3, indirect.iso3) AS country_iso3,
       CASE WHEN direct.iso3 IS NOT NULL THEN 'matched' WHEN decided IS NOT NULL THEN 'stored'
            WHEN typed IS NOT NULL THEN 'raw' END AS method
FROM looked_up
LEFT JOIN decisions USING (lookup)
LEFT JOIN hits direct ON direct.text = lookup
LEFT JOIN hits indirect ON indirect.text = decided
