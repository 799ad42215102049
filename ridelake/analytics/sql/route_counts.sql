-- uses: placed_rides
SELECT start_stationid, end_stationid, count(*) AS ride_count
FROM placed_rides
WHERE start_stationid <> end_stationid
GROUP BY ALL
