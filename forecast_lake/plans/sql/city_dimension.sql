-- One row per listed city, with its latest readable population and its share of the country.
WITH listed AS (
    SELECT country, city, run_date,
           CASE WHEN regexp_full_match(population, '[0-9]{1,12}|[0-9]{1,3}(,[0-9]{3}){1,3}')
                THEN CAST(replace(population, ',', '') AS BIGINT) END AS population
    FROM city_listings
    WHERE country IS NOT NULL AND city IS NOT NULL
),
cities AS (
    SELECT country, city, min(run_date) AS first_seen, max(run_date) AS last_seen,
           count(DISTINCT run_date) AS days_listed,
           first(population ORDER BY run_date DESC, population DESC)
               FILTER (WHERE population IS NOT NULL) AS population
    FROM listed GROUP BY country, city
)
SELECT cities.*, cca2, population / nullif(pop2024, 0) AS country_share
FROM cities LEFT JOIN country_stats USING (country)
