-- uses: placed_rides, cleaned_stations
SELECT station_zipcode AS zipcode, starttime::DATE AS date, count(*) AS rides
FROM placed_rides JOIN cleaned_stations ON stationid = start_stationid
WHERE starttime IS NOT NULL
GROUP BY ALL
