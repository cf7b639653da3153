-- Daily weather per city from the latest forecasts.
WITH current_rows AS (
    SELECT * FROM forecast_history
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1
),
counted AS (
    SELECT *, count(weather_main) OVER (PARTITION BY city, date, weather_main) AS frequency FROM current_rows
)
SELECT city, date, count(*) AS instants,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, max(windgust) AS max_windgust, max(pop) AS max_pop,
       count(*) FILTER (WHERE weathercode BETWEEN 200 AND 699) AS wet_instants,
       first(weather_main ORDER BY frequency DESC, weather_main) AS main_condition
FROM counted
GROUP BY city, date
