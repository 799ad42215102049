SELECT vehicleid,
       count(*) OVER (PARTITION BY vehicleid) AS ride_count,
       rideid AS last_rideid,
       endtime AS last_endtime,
       endpoint,
       stationid,
       greatest(0, (epoch_us(TIMESTAMP '2023-09-15 12:00:00') - epoch_us(endtime)) // 1000000)
           AS idle_seconds
FROM rides LEFT JOIN station_locks ON lockid = endlockid
WHERE vehicleid IS NOT NULL AND endtime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicleid ORDER BY endtime DESC, rideid DESC) = 1
