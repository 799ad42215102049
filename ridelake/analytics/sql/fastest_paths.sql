-- uses: placed_rides
WITH RECURSIVE trips AS (
    SELECT * FROM placed_rides WHERE start_stationid <> end_stationid AND seconds >= 1
), routes AS (
    SELECT start_stationid AS a, end_stationid AS b,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS cost
    FROM trips
    GROUP BY a, b
    HAVING count(*) >= 3
), hubs AS (
    SELECT stationid
    FROM trips JOIN stations ON stationid = start_stationid
    WHERE cityid IS NOT NULL
    GROUP BY cityid, stationid
    QUALIFY row_number() OVER (PARTITION BY cityid ORDER BY count(*) DESC, stationid) = 1
), paths(stationid, best) USING KEY (stationid) AS (
    SELECT stationid, [0, stationid] FROM hubs
    UNION ALL
    SELECT b, min([p.best[1] + cost, p.best[2]])
    FROM paths p
    JOIN routes ON a = p.stationid
    LEFT JOIN recurring.paths known ON known.stationid = b
    WHERE known.best IS NULL OR [p.best[1] + cost, p.best[2]] < known.best
    GROUP BY b
)
SELECT stationid, best[2] AS hub_stationid, best[1] AS travel_seconds
FROM stations LEFT JOIN paths USING (stationid)
