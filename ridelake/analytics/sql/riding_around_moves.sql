-- uses: replayed_client_versions
WITH moves AS (
    SELECT DISTINCT clientid, scd_start AS moved_on
    FROM replayed_client_versions
    WHERE scd_version > 1
), ridden AS (
    SELECT userid, starttime::DATE AS day FROM rides JOIN subscriptions USING (subscriptionid)
)
SELECT clientid AS userid,
       moved_on,
       count(*) FILTER (day < moved_on) AS rides_before,
       count(*) FILTER (day > moved_on) AS rides_after
FROM moves
LEFT JOIN ridden r ON r.userid = clientid AND day BETWEEN moved_on - 90 AND moved_on + 90
GROUP BY clientid, moved_on
