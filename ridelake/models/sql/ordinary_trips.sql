-- uses: placed_rides, readable_points
WITH sites AS (SELECT stationid, lat, lon FROM stations JOIN readable_points ON point = gpscoord)
SELECT rideid,
       seconds,
       2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                            + cos(radians(a.lat)) * cos(radians(b.lat))
                              * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km,
       starttime < DATE '2023-01-01' AS past
FROM placed_rides
JOIN sites a ON a.stationid = start_stationid
JOIN sites b ON b.stationid = end_stationid
WHERE a.stationid <> b.stationid AND seconds BETWEEN 60 AND 3600
