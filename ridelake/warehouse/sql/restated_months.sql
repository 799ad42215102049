-- A month is rewritten once if any of its facts has a report from the summer holiday of 2021.
-- uses: wide_facts
SELECT date_trunc('month', date)::DATE AS start_month,
       count(*) AS ride_count,
       count(*) FILTER (weather_sk = 4) AS unknown_weather_rides,
       bool_or(weather_sk <> 4 AND date BETWEEN '2021-07-01' AND '2021-08-31')::INT AS revision
FROM wide_facts
GROUP BY start_month
