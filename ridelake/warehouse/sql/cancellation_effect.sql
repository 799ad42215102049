-- uses: wide_facts, merged_client_versions
SELECT station_address,
       count(*) FILTER (date <= scd_end) AS rides_before_end,
       count(*) FILTER (date > scd_end) AS rides_after_end,
       rides_after_end - rides_before_end AS effect_on_station
FROM wide_facts
JOIN (SELECT DISTINCT clientid, scd_end FROM merged_client_versions WHERE scd_version = 1)
     USING (clientid)
GROUP BY station_address
