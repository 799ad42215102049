-- uses: route_counts
SELECT start_stationid, end_stationid, ride_count AS approx_rides
FROM route_counts
ORDER BY ride_count DESC, start_stationid, end_stationid
LIMIT 100
