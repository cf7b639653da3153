-- The rows whose stored continent is not what the first lookup line for their code says now.
WITH first_lines AS (
    SELECT * FROM continent_by_code QUALIFY row_number() OVER (PARTITION BY cca2 ORDER BY line_no) = 1
),
retagged AS (
    SELECT row_id, country, h.continent AS old_continent,
           CASE WHEN line_no IS NULL THEN 'unknown' ELSE l.continent END AS new_continent
    FROM forecast_history h LEFT JOIN first_lines l ON country = cca2
)
SELECT DISTINCT * FROM retagged WHERE old_continent IS DISTINCT FROM new_continent
