-- Every request that has landed, with the number of its attempts and the last of them.
WITH attempts AS (
    SELECT 'page' AS kind, run_id, slug AS request, page_id AS id, status FROM city_pages
    UNION
    SELECT 'forecast', run_id, city, response_id, status FROM forecast_responses
)
SELECT kind, run_id, request, count(*) AS attempts, max(id) AS last_id, arg_max_null(status, id) AS last_status
FROM attempts
GROUP BY kind, run_id, request
