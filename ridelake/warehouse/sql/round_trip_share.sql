-- uses: wide_facts
SELECT weekday,
       count(*) AS total_rides,
       count(*) FILTER (start_lockid = end_lockid) AS same_location_rides,
       100 * same_location_rides / total_rides AS same_location_percentage
FROM wide_facts
GROUP BY weekday
