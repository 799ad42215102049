-- uses: wide_facts
SELECT year::INT AS year,
       count(*) AS ride_count,
       count(DISTINCT clientid) AS client_count,
       count(*) FILTER (weather_sk = 4) AS unknown_weather_rides,
       sum(distance)::DECIMAL(20, 2) AS total_distance
FROM wide_facts
GROUP BY ALL
