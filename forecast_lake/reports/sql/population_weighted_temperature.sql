-- Each country's daily temperature, weighted by the populations of its listed cities.
WITH current_rows AS (
    SELECT * FROM forecast_history
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1
),
listed AS (
    SELECT country, city, run_date,
           CASE WHEN regexp_full_match(population, '[0-9]{1,12}|[0-9]{1,3}(,[0-9]{3}){1,3}')
                THEN CAST(replace(population, ',', '') AS BIGINT) END AS population
    FROM city_listings
    WHERE country IS NOT NULL AND city IS NOT NULL
),
populations AS (
    SELECT * FROM listed WHERE population IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY run_date DESC, population DESC) = 1
),
day_values AS (
    SELECT city, date, avg(temperature) AS temperature FROM current_rows WHERE temperature IS NOT NULL GROUP BY ALL
)
SELECT country, date, count(*) AS cities, CAST(sum(population) AS BIGINT) AS people,
       sum(temperature * population) / sum(population) AS weighted_temperature
FROM populations JOIN day_values USING (city)
WHERE population > 0
GROUP BY ALL
