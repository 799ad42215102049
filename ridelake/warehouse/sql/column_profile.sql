WITH cells AS (
    SELECT 'rides' AS table_name, to_json(t) AS record FROM rides t
    UNION ALL SELECT 'stations', to_json(t) FROM stations t
    UNION ALL SELECT 'station_locks', to_json(t) FROM station_locks t
    UNION ALL SELECT 'riders', to_json(t) FROM riders t
    UNION ALL SELECT 'subscriptions', to_json(t) FROM subscriptions t
    UNION ALL SELECT 'vehicles', to_json(t) FROM vehicles t
    UNION ALL SELECT 'bikelots', to_json(t) FROM bikelots t
    UNION ALL SELECT 'bike_types', to_json(t) FROM bike_types t
)
SELECT table_name,
       column_name,
       count(*) AS row_count,
       count(*) - count(json_extract_string(record, column_name)) AS null_count,
       count(DISTINCT json_extract_string(record, column_name)) AS distinct_count
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM cells)
GROUP BY ALL
