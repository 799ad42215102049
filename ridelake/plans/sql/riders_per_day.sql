SELECT starttime::DATE AS date, count(*) AS ride_count, count(DISTINCT userid) AS rider_count
FROM rides LEFT JOIN subscriptions USING (subscriptionid)
WHERE monthname(starttime) = 'July' AND dayname(starttime) = 'Sunday'
GROUP BY ALL
