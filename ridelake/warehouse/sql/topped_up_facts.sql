-- The facts of a week that two loads share: the second stores only those from 2022 on.
-- uses: wide_facts
SELECT ride_sk, date_sk, weather_sk, clientid, start_lockid, end_lockid, duration_us, distance,
       if(date < DATE '2022-01-01', 1, 2) AS load_run
FROM wide_facts
WHERE date BETWEEN '2021-12-27' AND '2022-01-02'
