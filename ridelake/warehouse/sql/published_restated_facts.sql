-- The restated facts, and how each differs from what it was without the changes before 2022.
-- uses: restated_facts, replayed_client_versions, rider_states
WITH daily AS (
    SELECT clientid, changed_at::DATE AS day, (address, country_code) AS details
    FROM rider_states
    WHERE updateid IS NULL OR changed_at >= DATE '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY clientid, changed_at::DATE
                               ORDER BY changed_at DESC, updateid DESC) = 1
), first_moves AS (
    SELECT clientid, day
    FROM daily
    WINDOW in_time AS (PARTITION BY clientid ORDER BY day)
    QUALIFY row_number() OVER in_time > 1 AND details IS DISTINCT FROM lag(details) OVER in_time
), versions AS (
    SELECT DISTINCT clientid, scd_version, scd_end,
           count(*) OVER (PARTITION BY clientid) AS client_rows
    FROM replayed_client_versions
), compared AS (
    SELECT f.*, scd_end, client_rows,
           address <> first_address
           OR scd_version <> (SELECT 1 + count(*) FROM first_moves m
                              WHERE m.clientid = f.clientid AND day < starttime::DATE) AS client,
           weather_sk <> first_weather_sk AS weather
    FROM restated_facts f JOIN versions USING (clientid, scd_version) JOIN rides ON rideid = ride_sk
)
SELECT ride_sk, weather_sk, distance, clientid, scd_version, address, scd_end, client_rows,
       CASE WHEN first_weather_sk IS NULL THEN 'added'
            WHEN client AND weather THEN 'both'
            WHEN client THEN 'client'
            WHEN weather THEN 'weather'
            ELSE 'unchanged' END AS change
FROM compared
