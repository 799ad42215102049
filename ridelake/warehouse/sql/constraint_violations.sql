-- A correct load can only breach the length limits on text that comes from the source.
-- uses: first_client_versions, lock_dimension
WITH rules(table_name, rule, columns) AS (
    VALUES ('dim_date', 'primary_key', ['date_sk']),
           ('dim_date', 'not_null',
            ['day_of_month', 'month', 'year', 'day_of_week', 'day_of_year', 'quarter']),
           ('dim_date', 'length', ['weekday', 'month_name']),
           ('dim_weather', 'primary_key', ['weather_sk']),
           ('dim_weather', 'length', ['weather_type', 'weather_description']),
           ('dim_clients', 'primary_key', ['client_sk']),
           ('dim_clients', 'not_null', ['clientid', 'scd_start', 'scd_version', 'scd_active']),
           ('dim_clients', 'length',
            ['name', 'email', 'address', 'country_code', 'subscription_type']),
           ('dim_locks', 'primary_key', ['lock_sk']),
           ('dim_locks', 'length',
            ['station_address', 'station_zipcode', 'station_district', 'station_type']),
           ('fact_rides', 'primary_key', ['ride_sk']),
           ('fact_rides', 'foreign_key',
            ['date_sk', 'weather_sk', 'client_sk', 'start_lock_sk', 'end_lock_sk']),
           ('fact_rides', 'not_null', ['duration'])
), too_long(breached) AS (
    SELECT unnest([CASE WHEN length(name) > 100 THEN 'name' END,
                   CASE WHEN length(address) > 255 THEN 'address' END,
                   CASE WHEN length(country_code) > 3 THEN 'country_code' END])
    FROM first_client_versions
    UNION ALL
    SELECT unnest([CASE WHEN length(station_address) > 255 THEN 'station_address' END,
                   CASE WHEN length(station_zipcode) > 10 THEN 'station_zipcode' END,
                   CASE WHEN length(station_district) > 100 THEN 'station_district' END,
                   CASE WHEN length(station_type) > 20 THEN 'station_type' END])
    FROM lock_dimension
)
SELECT table_name, column_name, rule, count(breached) AS violations
FROM (SELECT table_name, rule, unnest(columns) AS column_name FROM rules)
LEFT JOIN too_long ON breached = column_name
GROUP BY ALL
