WITH links(table_name, column_name, target, value) AS (
    SELECT 'rides', 'vehicleid', 'vehicles', vehicleid FROM rides
    UNION ALL SELECT 'rides', 'subscriptionid', 'subscriptions', subscriptionid FROM rides
    UNION ALL SELECT 'rides', 'startlockid', 'station_locks', startlockid FROM rides
    UNION ALL SELECT 'rides', 'endlockid', 'station_locks', endlockid FROM rides
    UNION ALL SELECT 'station_locks', 'stationid', 'stations', stationid FROM station_locks
    UNION ALL SELECT 'subscriptions', 'userid', 'riders', userid FROM subscriptions
    UNION ALL SELECT 'vehicles', 'bikelotid', 'bikelots', bikelotid FROM vehicles
    UNION ALL SELECT 'bikelots', 'biketypeid', 'bike_types', biketypeid FROM bikelots
), targets(name, id) AS (
    SELECT 'vehicles', vehicleid FROM vehicles
    UNION ALL SELECT 'subscriptions', subscriptionid FROM subscriptions
    UNION ALL SELECT 'station_locks', lockid FROM station_locks
    UNION ALL SELECT 'stations', stationid FROM stations
    UNION ALL SELECT 'riders', userid FROM riders
    UNION ALL SELECT 'bikelots', bikelotid FROM bikelots
    UNION ALL SELECT 'bike_types', biketypeid FROM bike_types
)
SELECT table_name,
       column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_rows,
       count(value) - count(id) AS orphan_rows,
       count(DISTINCT value) - count(DISTINCT id) AS orphan_values,
       (SELECT count(*) FROM targets t WHERE t.name = target) - count(DISTINCT id) AS unused_targets
FROM links LEFT JOIN targets ON name = target AND id = value
GROUP BY table_name, column_name, target
