WITH parts AS (
    SELECT file_name,
           regexp_extract(file_name, '^([^_]+)_(\d{4}-\d\d-\d\d)_([01]\d|2[0-3])h\.json$',
                          ['zipcode', 'day', 'hour']) AS name,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS report
    FROM weather_files
), readings AS (
    SELECT file_name,
           name.zipcode AS zipcode,
           TRY_CAST(name.day || ' ' || name.hour || ':00:00' AS TIMESTAMP) AS hour_start,
           CASE WHEN json_type(report, '$.weather[0].main') = 'VARCHAR'
                THEN lower(json_extract_string(report, '$.weather[0].main')) END AS sky,
           TRY_CAST(json_extract(report, '$.main.temp')::VARCHAR || '' AS DOUBLE) AS temp_k,
           TRY_CAST(json_extract(report, '$.rain."1h"')::VARCHAR || '' AS DOUBLE) AS rain_1h,
           TRY_CAST(json_extract(report, '$.wind.speed')::VARCHAR || '' AS DOUBLE) AS wind_speed
    FROM parts
), usable AS (
    SELECT *,
           CASE WHEN sky LIKE '%rain%' OR sky = 'snow' THEN 'onaangenaam'
                WHEN sky = 'clear' AND temp_k > 288.15::DOUBLE THEN 'aangenaam'
                ELSE 'neutraal' END AS weather_type
    FROM readings
    WHERE hour_start IS NOT NULL AND sky IS NOT NULL AND temp_k IS NOT NULL
)
SELECT r.file_name,
       CASE WHEN r.hour_start IS NULL THEN 'bad_name'
            WHEN u.file_name IS NULL THEN 'bad_body'
            ELSE 'ok' END AS status,
       u.* EXCLUDE (file_name)
FROM readings r
LEFT JOIN usable u ON u.file_name = r.file_name
