-- uses: rider_states, client_tariffs
WITH daily AS (
    SELECT *, changed_at::DATE AS day
    FROM rider_states
    QUALIFY row_number() OVER (PARTITION BY clientid, changed_at::DATE
                               ORDER BY changed_at DESC, updateid DESC) = 1
), changes AS (
    SELECT *
    FROM daily
    WINDOW history AS (PARTITION BY clientid ORDER BY day)
    QUALIFY lag(address) OVER history IS DISTINCT FROM address
         OR lag(country_code) OVER history IS DISTINCT FROM country_code
), versions AS (
    SELECT *, (row_number() OVER history)::INT AS scd_version, lead(day) OVER history AS next_day
    FROM changes
    WINDOW history AS (PARTITION BY clientid ORDER BY day)
)
SELECT clientid, name, address, country_code, subscription_type,
       if(scd_version = 1, first_day, day) AS scd_start,
       coalesce(next_day, DATE '2040-01-01') AS scd_end,
       scd_version,
       next_day IS NULL AS scd_active,
       last_ride_date
FROM versions JOIN client_tariffs USING (clientid)
