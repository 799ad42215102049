WITH hours AS (
    SELECT unnest(range(min(starttime)::DATE, max(starttime)::DATE + 1, INTERVAL 1 HOUR)) AS slot
    FROM rides
)
SELECT if(isodow(slot) > 5, 'weekend', 'weekday') AS day_type,
       hour(slot)::INT AS hour,
       count(DISTINCT slot) AS days,
       count(rideid) AS ride_count,
       count(rideid) / count(DISTINCT slot) AS rides_per_day
FROM hours LEFT JOIN rides ON date_trunc('hour', starttime) = slot
GROUP BY ALL
