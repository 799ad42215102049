-- uses: placed_rides
SELECT end_district AS destination_district, count(*) AS ride_count
FROM placed_rides JOIN station_locks ON lockid = startlockid
WHERE stationid = 1 AND hour(starttime) = 8 AND startlockid <> endlockid
  AND end_district IS NOT NULL
GROUP BY ALL
