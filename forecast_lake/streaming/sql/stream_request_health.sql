-- The outcomes of the forecast requests per hour.
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status < 400) AS answered,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status IS NULL) AS transport,
       requests - answered - not_found - throttled - transport AS other_errors,
       (requests - answered) / requests AS failure_rate
FROM (SELECT DISTINCT response_id, fetched_at, status FROM forecast_responses)
GROUP BY window_start
