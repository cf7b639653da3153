-- Nulls, distinct values, range and mean of each measure per day of issue.
WITH measures AS (
    SELECT run_date,
           CAST(COLUMNS(['temperature', 'feels_like', 'temp_min', 'temp_max', 'pressure', 'sea_level',
                         'grnd_level', 'humidity', 'weathercode', 'clouds_all', 'windspeed', 'winddirection',
                         'windgust', 'visibility', 'pop', 'latitude', 'longitude']) AS DOUBLE)
    FROM forecast_history
)
SELECT run_date, measure, count(*) AS row_count, count(*) - count(reading) AS null_count,
       count(DISTINCT reading) AS distinct_count,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
FROM measures UNPIVOT INCLUDE NULLS (reading FOR measure IN (COLUMNS(* EXCLUDE (run_date))))
GROUP BY ALL
