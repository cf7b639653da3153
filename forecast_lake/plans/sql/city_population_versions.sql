-- A version for each change in a city's daily population.
WITH listed AS (
    SELECT country, city, run_date,
           CASE WHEN regexp_full_match(population, '[0-9]{1,12}|[0-9]{1,3}(,[0-9]{3}){1,3}')
                THEN CAST(replace(population, ',', '') AS BIGINT) END AS population
    FROM city_listings
    WHERE country IS NOT NULL AND city IS NOT NULL
),
days AS (
    SELECT country, city, run_date, max(population) AS population
    FROM listed WHERE population IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM days
    QUALIFY population IS DISTINCT FROM lag(population) OVER (PARTITION BY country, city ORDER BY run_date)
)
SELECT country, city, run_date AS valid_from, lead(run_date) OVER by_day AS valid_to,
       CAST(row_number() OVER by_day AS INT) AS version, population
FROM changes
WINDOW by_day AS (PARTITION BY country, city ORDER BY run_date)
