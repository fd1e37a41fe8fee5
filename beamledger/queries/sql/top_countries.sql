-- The 25 countries with the most machines.
SELECT (row_number() OVER (ORDER BY machines DESC, country))::INT AS rank, country, machines
FROM country_totals
QUALIFY rank <= 25
