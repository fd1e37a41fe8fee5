-- The unquoted fields of every record of every export. The header is record 0.
WITH files AS (
    SELECT file_id, [record FOR record IN [regexp_replace(line, '\r$', '') FOR line IN
               regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\n])+')] IF record != ''] AS records
    FROM registry_files
), numbered AS (
    SELECT file_id, generate_subscripts(records, 1)::INT - 1 AS record_no, unnest(records) AS record FROM files
)
SELECT file_id, record_no,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM numbered
