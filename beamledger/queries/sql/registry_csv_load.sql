-- The normalized fields of the records of accepted exports, but for the overlong ones.
WITH stated AS (
    SELECT file_id, record_no,
           [if(lower(value) IN ('', 'nan', 'none', 'unspecified', 'n/a', 'na'), NULL, value)
            FOR value IN [regexp_replace(fields[place], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR place
                          IN [country_col, city_col, facility_col, manufacturer_col, model_col, energy_col]]] AS field
    FROM export_records JOIN csv_header_plan USING (file_id)
    WHERE accepted AND record_no > 0 AND len(fields) <= header_fields
)
SELECT file_id, record_no, field[1] AS country, field[2] AS city, field[3] AS facility, field[4] AS manufacturer,
       field[5] AS model, field[6] AS proton_energy,
       list_max(regexp_extract_all(field[6], '[0-9]+(?:\.[0-9]+)?')::DOUBLE[]) AS energy_num
FROM stated
