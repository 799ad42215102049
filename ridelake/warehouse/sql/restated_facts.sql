-- The facts with all changes and weather known, beside what they had without those before 2022.
-- uses: measured_rides, replayed_client_versions, rider_states
WITH final AS (
    SELECT ride_sk, weather_sk, distance, clientid, scd_version, address, date
    FROM measured_rides JOIN replayed_client_versions USING (clientid)
    WHERE date BETWEEN scd_start AND scd_end
    QUALIFY row_number() OVER (PARTITION BY ride_sk ORDER BY scd_version) = 1
), on_time AS (
    SELECT clientid, changed_at::DATE AS day, address
    FROM rider_states
    WHERE updateid IS NULL OR changed_at >= DATE '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY clientid, changed_at::DATE
                               ORDER BY changed_at DESC, updateid DESC) = 1
), earlier AS (
    SELECT ride_sk,
           any_value(if(date < DATE '2022-01-01', 4, weather_sk)) AS first_weather_sk,
           coalesce(arg_max(o.address, day) FILTER (day < date), arg_min(o.address, day))
               AS first_address
    FROM final JOIN on_time o USING (clientid)
    GROUP BY ride_sk
)
SELECT * EXCLUDE (date) FROM final LEFT JOIN earlier USING (ride_sk)
