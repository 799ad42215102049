-- The facts after a load of the rides before 2022, a client merge and a load of all rides.
-- uses: measured_rides, merged_client_versions
WITH early AS (
    SELECT * FROM measured_rides WHERE has_client AND date < DATE '2022-01-01'
)
SELECT ride_sk, 1 AS load_run, date AS ride_date, clientid, 1 AS scd_version, weather_sk, distance
FROM early
UNION ALL
SELECT ride_sk, 2, date, clientid, min(scd_version), weather_sk, distance
FROM measured_rides JOIN merged_client_versions USING (clientid)
WHERE date BETWEEN scd_start AND scd_end AND ride_sk NOT IN (SELECT ride_sk FROM early)
GROUP BY ride_sk, date, clientid, weather_sk, distance
