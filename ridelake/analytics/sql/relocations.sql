-- uses: placed_rides
SELECT rideid,
       lag(rideid) OVER history AS previous_rideid,
       vehicleid,
       lag(end_stationid) OVER history AS from_stationid,
       start_stationid AS to_stationid,
       lag(endtime) OVER history AS left_at,
       starttime AS found_at
FROM placed_rides
WHERE vehicleid IS NOT NULL AND starttime IS NOT NULL
WINDOW history AS (PARTITION BY vehicleid ORDER BY starttime, rideid)
QUALIFY from_stationid <> to_stationid
