-- uses: rider_states, client_tariffs, first_client_versions
WITH latest AS (
    SELECT *
    FROM rider_states
    WHERE changed_at < DATE '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY clientid ORDER BY changed_at DESC, updateid DESC) = 1
), moved AS (
    SELECT DISTINCT clientid, DATE '2022-01-01' AS moved_on
    FROM latest l JOIN first_client_versions v USING (clientid)
    WHERE l.address <> v.address OR l.country_code IS DISTINCT FROM v.country_code
)
SELECT v.* REPLACE (coalesce(moved_on, scd_end) AS scd_end, moved_on IS NULL AS scd_active)
FROM first_client_versions v LEFT JOIN moved USING (clientid)
UNION ALL
SELECT clientid, name, address, country_code, subscription_type,
       coalesce(moved_on, first_day), DATE '2040-01-01', if(moved_on IS NULL, 1, 2), true,
       last_ride_date
FROM latest JOIN client_tariffs USING (clientid) LEFT JOIN moved USING (clientid)
WHERE moved_on IS NOT NULL OR clientid NOT IN (SELECT clientid FROM first_client_versions)
