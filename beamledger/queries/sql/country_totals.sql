-- Every country's code, counts and energy figures.
SELECT country, arg_min(country_iso3, row_seq) AS country_iso3, count(*) AS machines,
       count(DISTINCT city) AS cities, count(DISTINCT facility) AS facilities,
       count(energy_num) AS energy_count, min(energy_num) AS energy_min,
       median(energy_num) AS energy_median, max(energy_num) AS energy_max
FROM machines_by_country
GROUP BY country
