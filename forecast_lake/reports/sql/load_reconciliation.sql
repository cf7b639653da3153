-- Each loaded run's city list beside what the history holds for it.
WITH loaded AS (
    SELECT run_id, city, count(DISTINCT row_id) AS loaded_rows, count(*) AS stored_rows,
           count(DISTINCT (date, hour)) AS instants
    FROM forecast_history GROUP BY ALL
),
listed AS (
    SELECT run_id, city, count(*) AS listings
    FROM city_listings WHERE run_id IN (SELECT run_id FROM forecast_history) GROUP BY ALL
)
SELECT coalesce(a.run_id, b.run_id) AS run_id, coalesce(a.city, b.city) AS city,
       coalesce(b.listings, 0) AS listings, coalesce(a.loaded_rows, 0) AS loaded_rows,
       coalesce(a.stored_rows - a.loaded_rows, 0) AS replayed_rows, coalesce(a.instants, 0) AS instants,
       CASE WHEN a.run_id IS NULL THEN 'missing' WHEN b.run_id IS NULL THEN 'unlisted' ELSE 'loaded' END AS state
FROM loaded a FULL JOIN listed b ON a.run_id = b.run_id AND a.city IS NOT DISTINCT FROM b.city
