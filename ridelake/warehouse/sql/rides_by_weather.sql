-- uses: wide_facts
SELECT weather_sk, weather_type, count(*) AS number_of_rides
FROM wide_facts
WHERE weather_sk < 4
GROUP BY ALL
