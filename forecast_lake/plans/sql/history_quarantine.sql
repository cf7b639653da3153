-- The rows that break a plausibility rule, with the names of the broken rules.
WITH screened AS (
    SELECT row_id, run_id, city,
           concat_ws(',',
                     CASE WHEN humidity < 0 OR humidity > 100 THEN 'humidity' END,
                     CASE WHEN temp_min > temp_max THEN 'min_max' END,
                     CASE WHEN pop < 0 OR pop > 1 THEN 'pop' END,
                     CASE WHEN temperature < -90 OR temperature > 60 THEN 'temperature' END,
                     CASE WHEN winddirection < 0 OR winddirection > 360 THEN 'winddirection' END,
                     CASE WHEN windspeed < 0 THEN 'windspeed' END) AS reasons
    FROM forecast_history
)
SELECT DISTINCT * FROM screened WHERE reasons <> ''
