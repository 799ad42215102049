WITH extracted(file_name, fields) AS (
    SELECT 'stations.csv',
           [stationid::TEXT, objectid, stationnr, type, street, number, zipcode, district, gpscoord,
            additionalinfo, labelid::TEXT, cityid::TEXT]
    FROM stations
    UNION ALL
    SELECT 'locks.csv', [lockid::TEXT, stationid::TEXT, stationlocknr::TEXT] FROM station_locks
    UNION ALL
    SELECT 'vehicles.csv',
           [vehicleid::TEXT, serialnumber, biketypedescription, NULL, lastmaintenanceon::TEXT]
    FROM vehicles LEFT JOIN bikelots USING (bikelotid) LEFT JOIN bike_types USING (biketypeid)
    UNION ALL
    SELECT 'users.csv', [userid::TEXT, email, street, number, zipcode, city, country_code]
    FROM riders
    UNION ALL
    SELECT 'rides.csv',
           [rideid::TEXT, starttime::TEXT, endtime::TEXT, startlockid::TEXT, endlockid::TEXT,
            vehicleid::TEXT, userid::TEXT]
    FROM rides LEFT JOIN subscriptions USING (subscriptionid)
)
SELECT file_name,
       fields[1]::BIGINT AS id,
       array_to_string([CASE WHEN field = '' OR regexp_matches(field, '[,"\r\n]')
                             THEN '"' || replace(field, '"', '""') || '"'
                             ELSE coalesce(field, '') END
                        FOR field IN fields], ',') AS record
FROM extracted
