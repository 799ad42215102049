-- uses: placed_rides, checked_weather_files
SELECT rideid, zipcode, hour_start, weather_type, temp_k
FROM placed_rides JOIN checked_weather_files USING (zipcode, hour_start)
