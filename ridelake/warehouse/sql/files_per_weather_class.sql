-- uses: weather_classes, checked_weather_files
SELECT c.*,
       (SELECT count(*)
        FROM checked_weather_files f
        WHERE f.weather_type = c.weather_type OR (c.weather_sk = 4 AND f.status <> 'ok')
       ) AS file_count
FROM weather_classes c
