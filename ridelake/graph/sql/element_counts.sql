WITH locks AS (SELECT * FROM station_locks WHERE stationid IS NOT NULL),
     located AS (SELECT * FROM stations WHERE district IS NOT NULL)
SELECT 'District' AS element, count(DISTINCT district) AS total FROM located
UNION ALL SELECT 'Station', count(*)
          FROM (SELECT stationid FROM located UNION SELECT stationid FROM locks)
UNION ALL SELECT 'Lock', count(*) FROM locks
UNION ALL SELECT 'Vehicle', count(*) FROM vehicles
UNION ALL SELECT 'User', count(*) FROM riders
UNION ALL SELECT 'Ride', count(*) FROM rides
UNION ALL SELECT 'STATION_LOCATED_IN', count(*) FROM located
UNION ALL SELECT 'LOCK_LOCATED_IN', count(*) FROM locks
UNION ALL SELECT 'STARTS_AT', count(*) FROM rides JOIN locks ON lockid = startlockid
UNION ALL SELECT 'ENDS_AT', count(*) FROM rides JOIN locks ON lockid = endlockid
UNION ALL SELECT 'USES', count(*) FROM rides JOIN vehicles USING (vehicleid)
UNION ALL SELECT 'INITIATED_BY', count(*)
          FROM rides JOIN subscriptions USING (subscriptionid) JOIN riders USING (userid)
