-- The history after a trip through CSV: unchanged, but for empty text turning null.
SELECT * EXCLUDE (run_id, run_date, loaded_at)
         REPLACE (nullif(city, '') AS city,
                  nullif(weather_main, '') AS weather_main,
                  nullif(weather_description, '') AS weather_description,
                  nullif(weather_icon, '') AS weather_icon,
                  nullif(sys_pod, '') AS sys_pod,
                  nullif(country, '') AS country,
                  nullif(continent, '') AS continent)
FROM forecast_history
