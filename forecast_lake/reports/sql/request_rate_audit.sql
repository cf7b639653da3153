-- The busiest trailing minute of each service and day.
WITH requests AS (
    SELECT 'pages' AS service, fetched_at, status FROM index_pages
    UNION ALL SELECT 'pages', fetched_at, status FROM city_pages
    UNION ALL SELECT 'forecast', fetched_at, status
              FROM (SELECT DISTINCT response_id, fetched_at, status FROM forecast_responses)
),
loads AS (
    SELECT *, count(*) OVER (PARTITION BY service ORDER BY epoch_us(fetched_at)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS in_minute
    FROM requests
)
SELECT service, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS requests,
       count(*) FILTER (WHERE status = 429) AS throttled, max(in_minute) AS peak_load,
       first(fetched_at ORDER BY in_minute DESC, fetched_at) AS peak_at
FROM loads
GROUP BY ALL
