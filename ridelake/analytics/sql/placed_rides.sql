-- Every ride with its start hour, its whole seconds and its stations, where those are known.
WITH locks AS (SELECT * FROM station_locks JOIN stations USING (stationid))
SELECT r.*,
       date_trunc('hour', starttime) AS hour_start,
       if(starttime <= endtime, (epoch_us(endtime) - epoch_us(starttime)) // 1000000, NULL)
           AS seconds,
       a.stationid AS start_stationid, a.district AS start_district, a.zipcode AS zipcode,
       b.stationid AS end_stationid, b.district AS end_district
FROM rides r
LEFT JOIN locks a ON a.lockid = startlockid
LEFT JOIN locks b ON b.lockid = endlockid
