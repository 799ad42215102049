-- uses: placed_rides
WITH stays AS (
    SELECT end_stationid AS stationid,
           epoch_us(lead(starttime) OVER history) - epoch_us(endtime) AS waited_us
    FROM placed_rides
    WHERE vehicleid IS NOT NULL AND starttime IS NOT NULL
    WINDOW history AS (PARTITION BY vehicleid ORDER BY starttime, rideid)
    QUALIFY lead(start_stationid) OVER history = end_stationid AND waited_us >= 0
)
SELECT stationid, count(*) AS stays, median(waited_us // 1000000)::DOUBLE AS median_seconds
FROM stays
GROUP BY ALL
