-- uses: wide_facts
SELECT ride_sk, date_sk, weather_sk, clientid, start_lockid, end_lockid, duration_us, distance
FROM wide_facts
