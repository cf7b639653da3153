-- The issues that move an instant's temperature by three degrees or more.
WITH issues AS (
    SELECT city, date, hour, run_date, temperature FROM forecast_history
    WHERE city IS NOT NULL AND temperature IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour, run_date ORDER BY row_id DESC) = 1
)
SELECT *, lag(run_date) OVER by_issue AS previous_run_date, lag(temperature) OVER by_issue AS previous_temperature
FROM issues
WINDOW by_issue AS (PARTITION BY city, date, hour ORDER BY run_date)
QUALIFY round(abs(temperature - previous_temperature), 2) >= 3
