-- uses: rider_states, client_tariffs
SELECT clientid, name, address, country_code, subscription_type,
       first_day AS scd_start, DATE '2040-01-01' AS scd_end, 1 AS scd_version, true AS scd_active,
       last_ride_date
FROM rider_states JOIN client_tariffs USING (clientid)
WHERE updateid IS NULL
