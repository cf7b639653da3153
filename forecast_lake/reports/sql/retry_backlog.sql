-- The listed names whose last attempt is absent, lost, throttled or a server error.
WITH last_attempts AS (
    SELECT * FROM forecast_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, city ORDER BY response_id DESC) = 1
),
attempts AS (
    SELECT run_id, city, count(DISTINCT response_id) AS attempts FROM forecast_responses GROUP BY ALL
),
requests AS (
    SELECT DISTINCT run_id, city FROM city_listings
    WHERE city IS NOT NULL AND run_id IN (SELECT run_id FROM forecast_responses)
)
SELECT run_id, city,
       CASE WHEN response_id IS NULL THEN 'never' WHEN status IS NULL THEN 'transport'
            WHEN status = 429 THEN 'throttled' ELSE 'server' END AS reason,
       coalesce(attempts, 0) AS attempts, status AS last_status, fetched_at AS last_fetched_at
FROM requests LEFT JOIN attempts USING (run_id, city) LEFT JOIN last_attempts USING (run_id, city)
WHERE status IS NULL OR status = 429 OR status >= 500
