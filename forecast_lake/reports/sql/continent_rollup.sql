-- The latest forecasts of each date by country, by continent and for the world.
WITH current_rows AS (
    SELECT * FROM forecast_history
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1
)
SELECT date,
       CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'world' END AS level,
       continent, country, count(*) AS instants, count(DISTINCT city) AS cities,
       avg(temperature) AS mean_temperature, max(windspeed) AS max_windspeed,
       avg(CAST(weathercode BETWEEN 200 AND 699 AS INT)) AS wet_share
FROM current_rows
GROUP BY date, ROLLUP (continent, country)
