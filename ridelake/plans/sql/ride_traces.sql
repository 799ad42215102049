-- What sound stores hold of each ride while the warehouse lacks the rides from 2022 on.
-- uses: judged_rides, sliced_documents
WITH locks AS (SELECT lockid FROM station_locks WHERE stationid IS NOT NULL)
SELECT rideid,
       (reason IS NULL AND starttime < DATE '2022-01-01')::BIGINT AS facts,
       (SELECT count(*) FROM sliced_documents d WHERE d.rideid = r.rideid) AS documents,
       1::BIGINT AS nodes,
       (SELECT count(*) FROM locks WHERE lockid = r.startlockid)
       + (SELECT count(*) FROM locks WHERE lockid = r.endlockid)
       + (SELECT count(*) FROM vehicles v WHERE v.vehicleid = r.vehicleid)
       + (SELECT count(*) FROM riders u WHERE u.userid = r.userid) AS edges,
       reason AS skip_reason,
       if(reason IS NULL AND facts = 0, 'missing', 'ok') AS status
FROM judged_rides r
