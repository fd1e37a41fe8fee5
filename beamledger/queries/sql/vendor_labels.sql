-- The tidied manufacturer labels with their counts and light keys.
WITH tidied AS (
    SELECT manufacturer.regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g').rtrim(',.;:-').rtrim(' ') AS label,
           count(*) AS machines
    FROM registry_normalize
    GROUP BY 1
)
SELECT label, machines,
       lower(label).regexp_replace('\([^)]{1,20}\)', ' ', 'g').regexp_replace('[^\pL\pN_]+', ' ', 'g').trim(' ')
           AS light_key,
       split_part(light_key, ' ', 1) IN ('acsi', 'asci') OR contains(light_key, 'advanced cyclotron systems')
           AS acsi_like
FROM tidied
WHERE label != ''
