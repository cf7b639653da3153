-- Three or more hot, or frosty, days in a row.
WITH current_rows AS (
    SELECT * FROM forecast_history
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1
),
days AS (
    SELECT city, 'heat' AS kind, date, max(temperature) AS reading FROM current_rows GROUP BY ALL HAVING reading >= 30
    UNION ALL
    SELECT city, 'frost', date, min(temperature) AS reading FROM current_rows GROUP BY ALL HAVING reading < 0
),
spells AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY city, kind ORDER BY date) AS INT) AS spell FROM days
)
SELECT city, kind, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INT) AS days,
       CASE WHEN kind = 'heat' THEN max(reading) ELSE min(reading) END AS peak
FROM spells
GROUP BY city, kind, spell
HAVING count(*) >= 3
