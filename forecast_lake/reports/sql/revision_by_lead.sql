-- How far earlier issues lie from the issue of the day itself.
WITH issues AS (
    SELECT *, CAST(date - run_date AS INT) AS lead_days FROM forecast_history
    WHERE city IS NOT NULL AND temperature IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour, run_date ORDER BY row_id DESC) = 1
),
differences AS (
    SELECT same_day.continent, early.lead_days, early.temperature - same_day.temperature AS difference
    FROM issues early JOIN issues same_day USING (city, date, hour)
    WHERE early.lead_days >= 1 AND same_day.lead_days = 0
)
SELECT continent, lead_days, count(*) AS pairs, avg(difference) AS bias, avg(abs(difference)) AS mean_abs,
       sqrt(avg(difference * difference)) AS rms
FROM differences
GROUP BY ALL
