-- The listed countries that do not have exactly one route.
WITH lookup AS (
    SELECT country,
           count(*) FILTER (WHERE continent IN ('Asia', 'Europe', 'Africa', 'North America', 'South America',
                                                'Oceania')) AS routes
    FROM continent_by_name GROUP BY country
),
countries AS (
    SELECT country, count(*) AS listings, count(DISTINCT city) AS cities FROM city_listings GROUP BY country
)
SELECT country,
       CASE WHEN routes IS NULL THEN 'no_match' WHEN routes = 0 THEN 'no_route' ELSE 'repeated' END AS problem,
       coalesce(routes, 0) AS routes, listings, cities
FROM countries LEFT JOIN lookup USING (country)
WHERE lookup.routes IS DISTINCT FROM 1
