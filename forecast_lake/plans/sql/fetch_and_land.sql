-- What lands for each run and listed name when the recorded last attempts are replayed.
WITH last_attempts AS (
    SELECT * FROM forecast_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, city ORDER BY response_id DESC) = 1
),
requests AS (
    SELECT run_id, city, count(*) AS listings FROM city_listings WHERE city IS NOT NULL GROUP BY ALL
),
landed AS (
    SELECT run_id, city, listings, body, CASE WHEN response_id IS NULL THEN 404 ELSE status END AS status
    FROM requests LEFT JOIN last_attempts USING (run_id, city)
)
SELECT run_id, city, listings, status,
       CASE WHEN status IS NULL THEN 'transport' WHEN status >= 400 THEN 'http' ELSE 'answered' END AS outcome,
       CASE WHEN status IS NOT NULL THEN strlen(body) END AS body_bytes
FROM landed
