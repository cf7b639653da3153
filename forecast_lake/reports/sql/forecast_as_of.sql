-- The noon forecast that had been loaded for each listed city before its day began.
WITH listed AS (SELECT DISTINCT run_date AS listed_on, city FROM city_listings WHERE city IS NOT NULL)
SELECT listed_on, listed.city, row_id, run_date AS issued_on, hour, temperature, weathercode
FROM listed LEFT JOIN forecast_history h
    ON h.city = listed.city AND h.date = listed_on AND h.hour BETWEEN '09:00:00' AND '12:00:00'
       AND h.loaded_at < CAST(listed_on AS TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY listed_on, listed.city ORDER BY hour DESC, run_date DESC, row_id DESC) = 1
