-- What each country resolves to in the two continent lookups.
WITH codes AS (
    SELECT cca2, count(*) AS matches, first(continent ORDER BY line_no) AS continent
    FROM continent_by_code GROUP BY cca2
),
names AS (
    SELECT country, count(*) AS matches, first(continent ORDER BY line_no) AS continent
    FROM continent_by_name GROUP BY country
)
SELECT place, country, cca2, pop2024, area, un_member,
       coalesce(codes.matches, 0) AS code_matches,
       coalesce(names.matches, 0) AS name_matches,
       CASE WHEN codes.matches IS NULL THEN 'unknown' ELSE nullif(codes.continent, '') END AS code_continent,
       nullif(names.continent, '') AS name_continent
FROM country_stats LEFT JOIN codes USING (cca2) LEFT JOIN names USING (country)
