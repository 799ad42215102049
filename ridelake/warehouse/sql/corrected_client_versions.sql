-- uses: rider_states, merged_client_versions
WITH corrections AS (
    SELECT clientid, address
    FROM rider_states
    WHERE changed_at >= DATE '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY clientid ORDER BY changed_at DESC, updateid DESC) = 1
)
SELECT v.* REPLACE (coalesce(c.address, v.address) AS address),
       coalesce(c.address <> v.address, false) AS overwritten
FROM merged_client_versions v
LEFT JOIN corrections c ON c.clientid = v.clientid AND v.scd_active
