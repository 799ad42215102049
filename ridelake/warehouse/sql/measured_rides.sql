-- The rides that are facts or only lack a client, with their day, weather and start station.
-- uses: judged_rides, date_dimension, cleaned_stations, readable_points
-- uses: checked_weather_files, weather_classes
SELECT rideid AS ride_sk,
       userid AS clientid,
       reason IS NULL AS has_client,
       startlockid AS start_lockid,
       endlockid AS end_lockid,
       epoch_us(endtime) - epoch_us(starttime) AS duration_us,
       (2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                             + cos(radians(a.lat)) * cos(radians(b.lat))
                               * pow(sin(radians(b.lon - a.lon) / 2), 2))))::DECIMAL(10, 2)
           AS distance,
       d.*,
       c.weather_sk,
       c.weather_type,
       origin.station_address,
       origin.station_zipcode,
       origin.station_district
FROM judged_rides r
JOIN date_dimension d ON d.date_sk = r.date_sk
JOIN cleaned_stations origin ON origin.stationid = start_stationid
LEFT JOIN cleaned_stations destination ON destination.stationid = end_stationid
LEFT JOIN readable_points a ON a.point = origin.station_coordinates
LEFT JOIN readable_points b ON b.point = coalesce(destination.station_coordinates, '(0,0)')
LEFT JOIN checked_weather_files w ON w.zipcode = origin.zipcode AND w.hour_start = r.hour_start
JOIN weather_classes c ON c.weather_type = coalesce(w.weather_type, 'weertype onbekend')
WHERE reason IS NULL OR (reason = 'no_client' AND (endlockid IS NULL OR end_stationid IS NOT NULL))
