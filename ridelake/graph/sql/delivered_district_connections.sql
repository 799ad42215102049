-- A lock in two stations, or a station in two districts, gives a ride several paths.
-- uses: ride_nodes, lock_edges, station_edges
WITH places AS (
    SELECT lock_id, station_id, district FROM lock_edges JOIN station_edges USING (station_id)
)
SELECT a.district AS start_district, b.district AS end_district, count(*) AS ride_count
FROM ride_nodes
JOIN places a ON a.lock_id = start_lock_id
JOIN places b ON b.lock_id = end_lock_id
WHERE a.district <> b.district AND (a.lock_id, a.station_id) <> (b.lock_id, b.station_id)
GROUP BY ALL
ORDER BY ride_count DESC, start_district, end_district
LIMIT 10
