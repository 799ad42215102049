-- uses: placed_rides, checked_weather_files
WITH needed AS (
    SELECT zipcode, hour_start, zipcode || strftime(hour_start, '_%Y-%m-%d_%Hh.json') AS file_name,
           count(*) AS ride_count
    FROM placed_rides ANTI JOIN checked_weather_files USING (zipcode, hour_start)
    WHERE zipcode <> '' AND starttime IS NOT NULL
    GROUP BY ALL
)
SELECT zipcode, hour_start, file_name, if(body IS NULL, 'absent', 'unusable') AS reason, ride_count
FROM needed LEFT JOIN weather_files USING (file_name)
