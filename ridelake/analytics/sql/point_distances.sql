-- uses: readable_points
SELECT rideid, a.lat AS start_lat, a.lon AS start_lon, b.lat AS end_lat, b.lon AS end_lon,
       2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                            + cos(radians(a.lat)) * cos(radians(b.lat))
                              * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance_km,
       CASE WHEN endtime > starttime
            THEN distance_km / ((epoch_us(endtime) - epoch_us(starttime)) / 3.6e9) END AS speed_kmh
FROM rides
LEFT JOIN readable_points a ON a.point = startpoint
LEFT JOIN readable_points b ON b.point = endpoint
