-- Each country's latest wind forecasts by compass sector.
WITH current_rows AS (
    SELECT * FROM forecast_history
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1
),
winds AS (
    SELECT country, windspeed,
           ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(winddirection + 22) // 45 + 1] AS sector
    FROM current_rows WHERE winddirection BETWEEN 0 AND 360 AND windspeed >= 0
)
SELECT country, sector, count(*) AS instants, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
       avg(windspeed) AS mean_windspeed, max(windspeed) AS max_windspeed
FROM winds
GROUP BY country, sector
