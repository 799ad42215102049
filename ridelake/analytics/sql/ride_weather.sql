-- uses: placed_rides, checked_weather_files
SELECT rideid, zipcode, coalesce(weather_type, 'weertype onbekend') AS weather_type, sky, temp_k
FROM placed_rides LEFT JOIN checked_weather_files USING (zipcode, hour_start)
