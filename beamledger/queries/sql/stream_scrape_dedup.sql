-- Each registry entry once per crawl, with its white space collapsed.
SELECT DISTINCT crawl_no, fingerprint,
       regexp_replace(COLUMNS(* EXCLUDE (crawl_no, fingerprint)), '[\t-\r\x85\pZ]+', ' ', 'g')
FROM (SELECT crawl_no, fingerprint, unnest(fields) FROM listed_entries)
