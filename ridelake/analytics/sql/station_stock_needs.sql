-- uses: placed_rides
WITH visits(stationid, instant, change) AS (
    SELECT start_stationid, starttime, -1 FROM placed_rides
    UNION ALL SELECT end_stationid, endtime, 1 FROM placed_rides
), balances AS (
    SELECT stationid, instant::DATE AS date,
           sum(change) OVER (PARTITION BY stationid, instant::DATE
                             ORDER BY instant)::BIGINT AS balance
    FROM visits
    WHERE instant IS NOT NULL
)
SELECT stationid,
       date,
       greatest(0, max(-balance)) AS vehicles_needed,
       greatest(0, max(balance)) AS free_locks_needed,
       locks,
       vehicles_needed + free_locks_needed > locks AS needs_visit
FROM balances
JOIN (SELECT stationid, count(*) AS locks FROM station_locks GROUP BY ALL) USING (stationid)
GROUP BY stationid, date, locks
