SELECT vehicleid::TEXT AS vehicle_id, count(*) AS ride_count
FROM rides JOIN vehicles USING (vehicleid)
GROUP BY ALL
ORDER BY ride_count DESC, vehicle_id
LIMIT 5
