-- The records of those nine-column files in which every record has nine fields, sound numbers and a real date.
WITH records AS (
    SELECT file_id, unnest([
        record FOR record IN regexp_extract_all(content || chr(13) || chr(10), '((?:[^"\n]|"[^"]*")*?)\r?\n', 1)
        IF record != ''
    ][2:]) AS record
    FROM staged_files
    WHERE layout = 'load9'
), split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS f
    FROM records
), judged AS (
    SELECT *, (
        len(f) = 9
        AND [] = [
            text FOR text IN list_select(f, [4, 5, 6, 7])
            IF NOT (text SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                    AND isfinite(try_cast(text AS DOUBLE)) IS TRUE) AND text IS NOT NULL
        ]
        AND [] = [
            text FOR text IN list_select(f, [7])
            IF try_cast(text AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
            -- The last digit other than 0 stays behind the point, wherever the exponent moves that.
            OR nullif(len(rtrim(replace(regexp_extract(text, '[0-9.]+'), '.', ''), '0')), 0)
               - len(regexp_extract(text, '^[+-]?([0-9]*)', 1))
               > coalesce(try_cast(regexp_extract(text, '[eE](.*)', 1) AS DOUBLE), 0)
        ]
        AND (f[2] IS NULL OR f[2] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND year(try_cast(f[2] AS DATE)) > 0)
    ) IS TRUE AS is_good
    FROM split
)
SELECT f[1] AS city, f[2]::DATE AS date, f[3] AS hour, f[4]::DOUBLE AS temperature, f[5]::DOUBLE AS windspeed,
       f[6]::DOUBLE AS winddirection, f[7]::DOUBLE::INTEGER AS weathercode, f[8] AS country, f[9] AS continent
FROM (FROM judged QUALIFY bool_and(is_good) OVER (PARTITION BY file_id))
