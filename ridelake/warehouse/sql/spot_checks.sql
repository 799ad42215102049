-- uses: refreshed_facts, measured_rides, merged_client_versions, rides_from_zipcode_on_day
SELECT 'source_ride' AS check_name, rideid, weather_sk, clientid, NULL::TEXT AS subscription_type,
       scd_version, NULL::BOOLEAN AS scd_active, NULL::TEXT AS address
FROM rides_from_zipcode_on_day LEFT JOIN refreshed_facts ON ride_sk = rideid
UNION ALL
SELECT 'fact', ride_sk, weather_sk, clientid, NULL, scd_version, NULL, NULL
FROM refreshed_facts
WHERE weather_sk = 3
  AND ride_sk IN (SELECT ride_sk FROM measured_rides WHERE station_zipcode = '2060')
UNION ALL
SELECT 'client', NULL, NULL, clientid, subscription_type, scd_version, scd_active, address
FROM merged_client_versions
WHERE clientid = 1
UNION ALL
SELECT 'corrected', NULL, NULL, 1, subscription_type, scd_version, true, 'TEST ADRES 2610 WILRIJK'
FROM merged_client_versions
WHERE clientid = 1 AND scd_active AND address <> 'TEST ADRES 2610 WILRIJK'
