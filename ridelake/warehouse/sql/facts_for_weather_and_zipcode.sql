-- uses: wide_facts
SELECT ride_sk, weather_sk, clientid, start_lockid, date_sk, date
FROM wide_facts
WHERE weather_sk = 3 AND station_zipcode = '2060'
