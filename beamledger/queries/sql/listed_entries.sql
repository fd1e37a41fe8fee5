-- The scraped rows that hold a registry entry, with its fingerprint.
SELECT page_id, row_no, crawl_no, struct_pack(country, city, facility, manufacturer, model, proton_energy) AS fields,
       md5(regexp_replace(concat_ws(' | ', country, city, facility, manufacturer, model, proton_energy),
                          '[\t-\r\x85\pZ]+', ' ', 'g')) AS fingerprint
FROM cells_aligned
WHERE tokens >= 6
