-- The records of the 28-column files, after each header, that have 28 fields and sound numbers.
WITH records AS (
    SELECT file_id, unnest([
        record FOR record IN regexp_extract_all(content || chr(13) || chr(10), '((?:[^"\n]|"[^"]*")*?)\r?\n', 1)
        IF record != ''
    ][2:]) AS record
    FROM staged_files
    WHERE layout = 'load28'
), split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS f
    FROM records
), judged AS (
    SELECT *, (
        len(f) = 28
        AND [] = [
            text FOR text IN list_select(f, [4, 5, 6, 7, 8, 9, 10, 11, 12, 16, 17, 18, 19, 20, 21, 23, 24])
            IF NOT (text SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                    AND isfinite(try_cast(text AS DOUBLE)) IS TRUE) AND text IS NOT NULL
        ]
        AND [] = [
            text FOR text IN list_select(f, [8, 9, 10, 11, 12, 16, 18, 20])
            IF try_cast(text AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
            -- The last digit other than 0 stays behind the point, wherever the exponent moves that.
            OR nullif(len(rtrim(replace(regexp_extract(text, '[0-9.]+'), '.', ''), '0')), 0)
               - len(regexp_extract(text, '^[+-]?([0-9]*)', 1))
               > coalesce(try_cast(regexp_extract(text, '[eE](.*)', 1) AS DOUBLE), 0)
        ]
    ) IS TRUE AS is_good
    FROM split
)
SELECT f[1] AS city, f[2] AS date, f[3] AS hour, f[4]::DOUBLE AS temperature, f[5]::DOUBLE AS feels_like,
       f[6]::DOUBLE AS temp_min, f[7]::DOUBLE AS temp_max, f[8]::DOUBLE::INTEGER AS pressure,
       f[9]::DOUBLE::INTEGER AS sea_level, f[10]::DOUBLE::INTEGER AS grnd_level, f[11]::DOUBLE::INTEGER AS humidity,
       f[12]::DOUBLE::INTEGER AS weathercode, f[13] AS weather_main, f[14] AS weather_description,
       f[15] AS weather_icon, f[16]::DOUBLE::INTEGER AS clouds_all, f[17]::DOUBLE AS windspeed,
       f[18]::DOUBLE::INTEGER AS winddirection, f[19]::DOUBLE AS windgust, f[20]::DOUBLE::INTEGER AS visibility,
       f[21]::DOUBLE AS pop, f[22] AS sys_pod, f[23]::DOUBLE AS latitude, f[24]::DOUBLE AS longitude,
       f[25] AS country, f[26] AS sunrise, f[27] AS sunset, f[28] AS continent
FROM judged
WHERE is_good
