-- uses: wide_facts
SELECT weekday AS day, count(*) AS number_of_rides
FROM wide_facts
WHERE isodow(date) <= 5
GROUP BY ALL
