-- uses: placed_rides, cleaned_stations
SELECT station_zipcode, year, count(*) AS ride_count, count(DISTINCT userid) AS riders
FROM (SELECT *, year(starttime) AS year FROM placed_rides WHERE starttime IS NOT NULL)
JOIN subscriptions USING (subscriptionid)
JOIN cleaned_stations ON stationid = start_stationid
WHERE userid IS NOT NULL
GROUP BY station_zipcode, ROLLUP (year)
