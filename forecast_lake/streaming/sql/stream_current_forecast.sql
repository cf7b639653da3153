-- The latest forecast per city and instant, and the first day that issued one.
SELECT city, date, hour, row_id, run_date, min(run_date) OVER (PARTITION BY city, date, hour) AS first_run_date,
       temperature, windspeed, winddirection, weathercode
FROM forecast_history
WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1
