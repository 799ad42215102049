WITH ridden AS (
    SELECT userid, min(starttime)::DATE AS first_ride
    FROM subscriptions JOIN rides USING (subscriptionid)
    GROUP BY userid
)
SELECT userid AS clientid,
       subscriptiontypeid::VARCHAR AS subscription_type,
       coalesce(min(first_ride), min(validfrom)) AS first_day,
       min(validfrom) AS last_ride_date
FROM subscriptions LEFT JOIN ridden USING (userid)
GROUP BY userid, subscriptiontypeid
HAVING first_day IS NOT NULL
