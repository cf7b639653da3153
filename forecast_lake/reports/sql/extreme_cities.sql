-- The ten hottest, coldest and windiest cities per continent and date.
WITH current_rows AS (
    SELECT * FROM forecast_history
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1
),
readings AS (
    SELECT continent, date, city, 'hottest' AS category, max(temperature) AS reading, -1 AS direction
    FROM current_rows GROUP BY ALL
    UNION ALL SELECT continent, date, city, 'coldest', min(temperature), 1 FROM current_rows GROUP BY ALL
    UNION ALL SELECT continent, date, city, 'windiest', max(windspeed), -1 FROM current_rows GROUP BY ALL
)
SELECT continent, date, category,
       CAST(row_number() OVER (PARTITION BY continent, date, category ORDER BY direction * reading, city) AS INT)
           AS "position",
       city, reading
FROM readings
WHERE reading IS NOT NULL
QUALIFY "position" <= 10
