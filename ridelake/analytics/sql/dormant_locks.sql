WITH locks AS (
    SELECT lockid, stationid, count(*) OVER (PARTITION BY stationid) AS neighbours
    FROM station_locks JOIN stations USING (stationid)
), visits AS (
    SELECT lockid, stationid, day
    FROM (SELECT startlockid AS lockid, starttime::DATE AS day FROM rides
          UNION ALL SELECT endlockid, endtime::DATE FROM rides)
    JOIN locks USING (lockid)
), last_uses AS (
    SELECT *, (SELECT max(day) FROM visits v WHERE v.lockid = l.lockid) AS last_used FROM locks l
)
SELECT l.lockid, l.stationid, last_used, count(day) / neighbours AS missed_uses
FROM last_uses l
LEFT JOIN visits v ON v.stationid = l.stationid AND day > coalesce(last_used, '-infinity')
GROUP BY l.lockid, l.stationid, last_used, neighbours
