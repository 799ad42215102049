-- uses: placed_rides
WITH visits(stationid, instant, kind) AS (
    SELECT start_stationid, starttime, 'departure' FROM placed_rides
    UNION ALL SELECT end_stationid, endtime, 'arrival' FROM placed_rides
)
SELECT stationid,
       date_trunc('hour', instant) AS hour_start,
       count(*) FILTER (kind = 'departure') AS departures,
       count(*) FILTER (kind = 'arrival') AS arrivals
FROM visits
WHERE stationid IS NOT NULL AND instant IS NOT NULL
GROUP BY ALL
