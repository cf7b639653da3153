-- One row per run and set of equal forecast values.
SELECT min(row_id) AS row_id, * EXCLUDE (row_id, run_date, loaded_at), count(*) AS copies
FROM forecast_history
GROUP BY ALL
