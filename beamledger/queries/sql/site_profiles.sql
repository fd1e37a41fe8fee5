-- Every site with its size, main city and rank in the country.
WITH cities AS (
    SELECT country, facility, city, count(*) AS in_city
    FROM machines_by_country
    WHERE facility IS NOT NULL
    GROUP BY ALL
)
SELECT country, facility, sum(in_city)::BIGINT AS machines, count(city) AS cities,
       first(city ORDER BY in_city DESC, city) FILTER (WHERE city IS NOT NULL) AS top_city,
       (row_number() OVER (PARTITION BY country ORDER BY sum(in_city) DESC, facility))::INT AS rank
FROM cities
GROUP BY country, facility
