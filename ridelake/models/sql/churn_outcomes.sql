-- The users active before 2023, whether they churned, and how long they had been silent.
SELECT userid,
       NOT bool_or(starttime >= cutoff AND starttime < cutoff + 180) AS churned,
       epoch(cutoff - max(starttime) FILTER (starttime < cutoff)) AS silent_seconds
FROM (SELECT *, DATE '2023-01-01' AS cutoff FROM rides) JOIN subscriptions USING (subscriptionid)
WHERE userid IS NOT NULL
GROUP BY userid, cutoff
HAVING bool_or(starttime >= cutoff - 180 AND starttime < cutoff)
