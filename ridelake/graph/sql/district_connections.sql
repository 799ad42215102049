-- uses: placed_rides
SELECT start_district, end_district, count(*) AS ride_count
FROM placed_rides
WHERE start_district <> end_district
GROUP BY ALL
ORDER BY ride_count DESC, start_district, end_district
LIMIT 10
