-- uses: replayed_client_versions
SELECT rideid, userid AS clientid, scd_version, address, country_code
FROM rides
LEFT JOIN subscriptions USING (subscriptionid)
LEFT JOIN replayed_client_versions v
       ON v.clientid = userid AND starttime::DATE BETWEEN scd_start AND scd_end
QUALIFY row_number() OVER (PARTITION BY rideid ORDER BY scd_version) = 1
