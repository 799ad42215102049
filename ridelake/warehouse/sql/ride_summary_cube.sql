-- uses: wide_facts
SELECT year::INT AS year,
       station_district,
       weather_type,
       count(*) AS ride_count,
       count(DISTINCT clientid) AS client_count,
       sum(duration_us // 1000000)::BIGINT AS total_seconds,
       sum(distance)::DECIMAL(20, 2) AS total_distance
FROM wide_facts
GROUP BY CUBE (year, station_district, weather_type)
HAVING count(*) > 0
