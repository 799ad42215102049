WITH arrivals AS (
    SELECT vehicleid, stationid, max(endtime) AS arrived, TIMESTAMP '2023-09-15 12:00:00' AS now
    FROM rides JOIN vehicles USING (vehicleid) JOIN station_locks ON lockid = endlockid
    WHERE stationid IS NOT NULL
    GROUP BY vehicleid, stationid
), tried AS (
    SELECT *, unnest(generate_series(0, date_diff('month', arrived, now)))::INT AS months
    FROM arrivals a
    WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.vehicleid = a.vehicleid AND starttime > arrived)
), idle AS (
    SELECT vehicleid, stationid, max(months) AS months_idle,
           min(epoch_us(now) - epoch_us(arrived + to_months(months))) // 60000000 AS minutes
    FROM tried
    WHERE arrived + to_months(months) <= now
    GROUP BY ALL
)
SELECT vehicleid::TEXT AS vehicle_id,
       stationid::TEXT AS station_id,
       months_idle,
       (minutes // 1440)::INT AS days_idle,
       (minutes % 1440 // 60)::INT AS hours_idle,
       (minutes % 1440)::INT AS minutes_idle
FROM idle
ORDER BY days_idle DESC, hours_idle DESC, minutes_idle DESC, vehicle_id, station_id
LIMIT 10
