-- Every country spelling, resolved by the country list and then by the stored decisions.
WITH spellings AS (
    SELECT country AS country_raw, count(*) AS machines,
           CASE lower(country) WHEN 'dubai' THEN 'United Arab Emirates'
                WHEN 'northern ireland' THEN 'United Kingdom' ELSE country END AS lookup
    FROM registry_normalize
    WHERE country IS NOT NULL
    GROUP BY country
), decisions AS (
    SELECT cache_key AS lookup, arg_max(cache_value, entry_seq) AS decided
    FROM cache_entries
    WHERE cache_name = 'country'
    GROUP BY cache_key
), hits AS (
    SELECT text, name_short, iso3,
           list_contains([lower(n) FOR n IN list_concat([iso3, name_short], aliases)], lower(text)) AS named
    FROM (SELECT lookup AS text FROM spellings UNION SELECT decided FROM decisions)
    JOIN country_names
      ON list_contains([lower(n) FOR n IN list_concat([iso3, name_short], aliases)], lower(text))
      OR regexp_matches(lower(text), name_regex)
    QUALIFY named = bool_or(named) OVER (PARTITION BY text)
), matches AS (
    SELECT text, count(*) AS candidates,
           if(count(*) = 1, min(name_short), NULL) AS country, if(count(*) = 1, min(iso3), NULL) AS code
    FROM hits
    GROUP BY text
)
SELECT country_raw, machines, lookup, coalesce(direct.candidates, 0)::INT AS candidates,
       coalesce(direct.country, decided, lookup) AS country,
       coalesce(direct.code, indirect.code) AS country_iso3,
       CASE WHEN direct.candidates = 1 THEN 'matched' WHEN decided IS NOT NULL THEN 'stored' ELSE 'raw' END AS method
FROM spellings
LEFT JOIN decisions USING (lookup)
LEFT JOIN matches direct ON direct.text = lookup
LEFT JOIN matches indirect ON indirect.text = decided
