-- uses: wide_facts
SELECT date_trunc('month', starttime)::DATE AS month,
       count(*) AS source_rides,
       count(ride_sk) AS loaded_rides,
       count(*) - count(ride_sk) AS rejected_rides,
       count(ride_sk) - count(end_lockid) AS no_end_lock_rides,
       count(*) FILTER (weather_sk = 4) AS unknown_weather_rides
FROM rides LEFT JOIN wide_facts ON ride_sk = rideid
GROUP BY 1
