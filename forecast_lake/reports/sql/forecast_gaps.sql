-- Neighbouring instants of a city that lie more than three hours apart.
WITH instants AS (
    SELECT DISTINCT city, date + CAST(hour AS TIME) AS instant FROM forecast_history WHERE city IS NOT NULL
),
steps AS (
    SELECT city, instant AS gap_start, lead(instant) OVER (PARTITION BY city ORDER BY instant) AS gap_end
    FROM instants
)
SELECT *, date_diff('second', gap_start, gap_end) / 3600 AS gap_hours
FROM steps
WHERE gap_end > gap_start + INTERVAL 3 HOUR
