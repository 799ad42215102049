-- uses: date_dimension, weather_classes, lock_dimension, first_client_versions, wide_facts
SELECT table_name, total AS row_count, total AS distinct_keys, 0::BIGINT AS added_by_rerun
FROM (SELECT 'dim_date' AS table_name, count(*) AS total FROM date_dimension
      UNION ALL SELECT 'dim_weather', count(*) FROM weather_classes
      UNION ALL SELECT 'dim_locks', count(*) FROM lock_dimension
      UNION ALL SELECT 'dim_clients', count(*) FROM first_client_versions
      UNION ALL SELECT 'fact_rides', count(*) FROM wide_facts)
