-- uses: placed_rides, checked_weather_files
SELECT zipcode, hour_start, weather_type, temp_k, count(rideid) AS rides
FROM checked_weather_files LEFT JOIN placed_rides USING (zipcode, hour_start)
WHERE status = 'ok'
GROUP BY ALL
