WITH reach AS (
    SELECT *,
           max(endtime) OVER (PARTITION BY subscriptionid ORDER BY starttime, rideid
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM rides
    WHERE subscriptionid IS NOT NULL AND starttime <= endtime
), numbered AS (
    SELECT *,
           count(*) FILTER (starttime > latest_end + INTERVAL 15 MINUTE)
               OVER (PARTITION BY subscriptionid ORDER BY starttime, rideid) AS journey
    FROM reach
)
SELECT subscriptionid, min(starttime) AS journey_start, max(endtime) AS journey_end,
       count(*) AS ride_count
FROM numbered
GROUP BY subscriptionid, journey
