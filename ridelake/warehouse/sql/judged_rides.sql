-- Every ride with its user, its stations and the reason, if any, why it is not a fact.
-- uses: date_dimension, first_client_versions, placed_rides
SELECT r.*,
       s.userid,
       d.date_sk,
       CASE WHEN starttime IS NULL OR endtime IS NULL THEN 'missing_time'
            WHEN start_stationid IS NULL THEN 'no_start_station'
            WHEN s.subscriptionid IS NULL THEN 'no_subscription'
            WHEN starttime > endtime THEN 'start_after_end'
            WHEN d.date_sk IS NULL THEN 'no_date'
            WHEN NOT EXISTS (SELECT 1
                             FROM first_client_versions
                             WHERE clientid = s.userid AND d.date BETWEEN scd_start AND scd_end)
                 THEN 'no_client'
            WHEN endlockid IS NOT NULL AND end_stationid IS NULL THEN 'no_end_lock' END AS reason
FROM placed_rides r
LEFT JOIN subscriptions s ON s.subscriptionid = r.subscriptionid
LEFT JOIN date_dimension d ON d.date = starttime::DATE
