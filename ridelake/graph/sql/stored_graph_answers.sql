-- uses: ride_nodes, lock_edges, station_edges
WITH used AS (
    SELECT vehicle_id, count(*) AS ride_count FROM ride_nodes WHERE vehicle_id NOTNULL GROUP BY ALL
), reached AS (
    SELECT district, count(*) AS ride_count
    FROM ride_nodes
    JOIN lock_edges a ON a.lock_id = start_lock_id
    JOIN lock_edges b ON b.lock_id = end_lock_id
    JOIN station_edges s ON s.station_id = b.station_id
    WHERE a.station_id = '60000001'
      AND hour(start_time) = 8
      AND (a.lock_id, a.station_id) <> (b.lock_id, b.station_id)
    GROUP BY ALL
), arrivals AS (
    SELECT vehicle_id, station_id, max(end_time) AS arrived, TIMESTAMP '2023-09-15 12:00:00' AS now
    FROM ride_nodes JOIN lock_edges ON lock_id = end_lock_id
    WHERE vehicle_id NOTNULL
    GROUP BY vehicle_id, station_id
), tried AS (
    SELECT *, unnest(generate_series(0, date_diff('month', arrived, now)))::INT AS months
    FROM arrivals a
    WHERE NOT EXISTS (FROM ride_nodes r WHERE r.vehicle_id = a.vehicle_id AND start_time > arrived)
), idle AS (
    SELECT vehicle_id, station_id, max(months) AS months_idle,
           min(epoch_us(now) - epoch_us(arrived + to_months(months))) // 60000000 AS minutes
    FROM tried
    WHERE arrived + to_months(months) <= now
    GROUP BY ALL
), answers AS (
    SELECT 'top_vehicles' AS question, 5 AS most, * FROM used
    UNION ALL BY NAME SELECT 'destination_districts' AS question, * FROM reached
    UNION ALL BY NAME SELECT 'idle_vehicles' AS question, 10 AS most, * FROM idle
)
SELECT question,
       (row_number() OVER (PARTITION BY question ORDER BY ride_count DESC, minutes DESC,
                           vehicle_id, station_id, district))::INT AS rank,
       vehicle_id, station_id, district, ride_count, months_idle,
       (minutes // 1440)::INT AS days_idle,
       (minutes % 1440 // 60)::INT AS hours_idle,
       (minutes % 1440)::INT AS minutes_idle
FROM answers
QUALIFY most IS NULL OR rank <= most
