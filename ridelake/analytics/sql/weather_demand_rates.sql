-- uses: reported_hours
WITH rates AS (
    SELECT zipcode, weather_type, count(*) AS hours, sum(rides)::BIGINT AS ride_count,
           sum(rides) / count(*) AS rides_per_hour
    FROM reported_hours
    GROUP BY ALL
)
SELECT r.*, r.rides_per_hour / nullif(neutral.rides_per_hour, 0) AS ratio_to_neutral
FROM rates r
LEFT JOIN rates neutral ON neutral.zipcode = r.zipcode AND neutral.weather_type = 'neutraal'
