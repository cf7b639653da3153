-- Temperatures at full hours: the points themselves, and straight lines across up to six hours.
WITH current_rows AS (
    SELECT * FROM forecast_history
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1
),
points AS (
    SELECT city, date + CAST(hour AS TIME) AS instant, temperature FROM current_rows WHERE temperature IS NOT NULL
),
segments AS (
    SELECT *, lead(instant) OVER by_time AS next_instant, lead(temperature) OVER by_time AS next_temperature
    FROM points WINDOW by_time AS (PARTITION BY city ORDER BY instant)
),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', instant) + INTERVAL 1 HOUR, next_instant, INTERVAL 1 HOUR)) AS valid_at
    FROM segments WHERE next_instant <= instant + INTERVAL 6 HOUR
)
SELECT city, instant AS valid_at, temperature, false AS interpolated
FROM points WHERE instant = date_trunc('hour', instant)
UNION ALL
SELECT city, valid_at,
       temperature + (next_temperature - temperature) * epoch(valid_at - instant) / epoch(next_instant - instant),
       true
FROM hours
