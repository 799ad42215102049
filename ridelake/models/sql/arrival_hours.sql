-- uses: placed_rides
SELECT end_stationid AS stationid, list(hour(endtime)) AS hours
FROM placed_rides
WHERE endtime IS NOT NULL AND end_stationid IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 50
