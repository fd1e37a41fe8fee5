-- The raw registry with stripped values, nulls for placeholders, and the greatest number in the energy text.
WITH stripped AS (
    SELECT row_seq,
           regexp_replace(COLUMNS(* EXCLUDE row_seq), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM registry_raw
), stated AS (
    SELECT row_seq,
           list_filter([COLUMNS(* EXCLUDE row_seq)],
                       lambda v: lower(v) NOT IN ('', 'nan', 'none', 'unspecified', 'n/a', 'na'))[1]
    FROM stripped
)
SELECT *, list_max(regexp_extract_all(proton_energy, '[0-9]+(?:\.[0-9]+)?')::DOUBLE[]) AS energy_num
FROM stated
