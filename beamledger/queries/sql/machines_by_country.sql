-- The normalized rows that have a country, with its resolved name and code.
SELECT machine.* REPLACE (resolved.country AS country), resolved.country_iso3
FROM registry_normalize machine
JOIN country_resolve resolved ON resolved.country_raw = machine.country
