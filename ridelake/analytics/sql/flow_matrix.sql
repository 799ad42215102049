-- uses: placed_rides
SELECT start_stationid,
       end_stationid,
       count(*) AS ride_count,
       count(*) / sum(count(*)) OVER (PARTITION BY start_stationid) AS origin_share,
       median(seconds)::DOUBLE AS median_seconds
FROM placed_rides
WHERE start_stationid IS NOT NULL AND end_stationid IS NOT NULL AND starttime <= endtime
GROUP BY start_stationid, end_stationid
