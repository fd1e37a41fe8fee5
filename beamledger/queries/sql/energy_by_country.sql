-- The energy figures of the 25 countries with the most numeric energies.
SELECT (row_number() OVER (ORDER BY energy_count DESC, country))::INT AS rank,
       country, energy_count, energy_min, energy_median, energy_max
FROM country_totals
QUALIFY rank <= 25
