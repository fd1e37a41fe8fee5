-- Every distinct scraped row, aligned to the six fields by the least suspicious run of six tokens.
WITH pieces AS (
    SELECT DISTINCT page_id, row_no, crawl_no,
           [regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR piece IN regexp_split_to_array(coalesce(array_to_string(cells, chr(9)), ''), '[\t\r\n]')] AS pieces,
           ['', 'country', 'city', 'facility', 'manufacturer', 'model', 'proton energy', 'proton energy (mev)'] AS noise
    FROM scraped_rows
), tokens AS (
    SELECT *,
           [regexp_replace(piece, '(?i)^(country|city|facility|manufacturer|model|proton energy( \(mev\))?)'
                                  || '[\t-\r\x85\pZ]*[:-]?[\t-\r\x85\pZ]+', '')
            FOR piece IN pieces IF lower(regexp_replace(piece, '[\t-\r\x85\pZ]+', ' ', 'g')) NOT IN noise] AS rests,
           [rest FOR rest IN rests IF lower(regexp_replace(rest, '[\t-\r\x85\pZ]+', ' ', 'g')) NOT IN noise] AS found
    FROM pieces
), windows AS (
    SELECT *, [10 * regexp_matches(lower(regexp_replace(token, '[\t-\r\x85\pZ]+', ' ', 'g')),
                                   '^(\p{Nd}+$|(country|city|facility|manufacturer|model|proton energy) )')::INT
               FOR token IN found] AS bad,
           list_min([{'badness': list_sum(bad[i:i + 5]), 'start': i} FOR i IN range(1, len(found) - 4)]) AS best
    FROM tokens
)
SELECT page_id, row_no, crawl_no, len(found)::INT AS tokens,
       CASE WHEN len(found) = 0 THEN 'empty' WHEN len(found) < 6 THEN 'short'
            WHEN len(found) = 6 THEN 'exact' ELSE 'trimmed' END AS status,
       best.start::INT AS first_token, best.badness::INT AS badness,
       found[best.start] AS country, found[best.start + 1] AS city, found[best.start + 2] AS facility,
       found[best.start + 3] AS manufacturer, found[best.start + 4] AS model, found[best.start + 5] AS proton_energy
FROM windows
