-- Where each export keeps the six fields: under the first wording that is present, and of equal names the last.
WITH headers AS (
    SELECT file_id, coalesce(len(fields), 0)::INT AS header_fields,
           list_reverse([lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
                         FOR name IN fields]) AS backwards
    FROM registry_files LEFT JOIN (SELECT * FROM export_records WHERE record_no = 0) USING (file_id)
), places AS (
    SELECT *, [[(header_fields + 1 - list_position(backwards, name))::INT FOR name IN names IF name IN backwards][1]
               FOR names IN [
        ['country', 'member state', 'state', 'country/region', 'country region', 'nation', 'country name'],
        ['city'], ['facility'], ['manufacturer'], ['model'],
        ['proton energy (mev)', 'proton energy', 'energy (mev)', 'proton energy mev', 'proton energy/mev']]] AS place
    FROM headers
)
SELECT file_id, header_fields, place[1] AS country_col, place[2] AS city_col, place[3] AS facility_col,
       place[4] AS manufacturer_col, place[5] AS model_col, place[6] AS energy_col, place[1] IS NOT NULL AS accepted
FROM places
