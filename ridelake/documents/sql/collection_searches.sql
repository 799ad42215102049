-- uses: archive_elements, documents_in_period, documents_by_bike_type, documents_by_startpoint
SELECT 'period' AS search, * FROM documents_in_period
UNION ALL BY NAME
SELECT 'bike_type' AS search, * FROM documents_by_bike_type
UNION ALL BY NAME
SELECT 'long_ride' AS search,
       * EXCLUDE (file_name, position, ended),
       epoch_ms(date_trunc('millisecond', ended)) - epoch_ms(date_trunc('millisecond', starttime))
           AS duration_ms
FROM archive_elements
WHERE duration_ms > 3600000
UNION ALL BY NAME
SELECT 'startpoint' AS search, * FROM documents_by_startpoint
