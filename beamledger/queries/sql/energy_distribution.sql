-- Every country's energies in bands of 5 MeV.
WITH bands AS (
    SELECT country, floor(energy_num / 5) * 5 AS band_low, count(*) AS machines
    FROM machines_by_country
    WHERE energy_num IS NOT NULL
    GROUP BY ALL
)
SELECT *, machines / sum(machines) OVER whole AS share,
       sum(machines) OVER (whole ORDER BY band_low) / sum(machines) OVER whole AS running_share
FROM bands
WINDOW whole AS (PARTITION BY country)
