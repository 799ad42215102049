-- uses: route_counts
WITH RECURSIVE links AS (
    SELECT a, b
    FROM (SELECT start_stationid AS a, end_stationid AS b, ride_count FROM route_counts
          UNION ALL SELECT end_stationid, start_stationid, ride_count FROM route_counts)
    GROUP BY ALL
    HAVING sum(ride_count) >= 3
), reachable(stationid, other) AS (
    SELECT stationid, stationid FROM stations
    UNION
    SELECT stationid, b FROM reachable JOIN links ON a = other
)
SELECT stationid, min(other) AS area_id, count(*) AS area_size FROM reachable GROUP BY ALL
