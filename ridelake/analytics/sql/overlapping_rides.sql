SELECT a.rideid AS first_rideid,
       b.rideid AS second_rideid,
       a.vehicleid,
       epoch_us(least(a.endtime, b.endtime)) - epoch_us(greatest(a.starttime, b.starttime))
           AS overlap_us,
       (a.startpoint, a.endpoint, a.starttime, a.endtime,
        a.subscriptionid, a.startlockid, a.endlockid)
       IS NOT DISTINCT FROM
       (b.startpoint, b.endpoint, b.starttime, b.endtime,
        b.subscriptionid, b.startlockid, b.endlockid) AS same_booking
FROM rides a
JOIN rides b ON a.vehicleid = b.vehicleid AND a.rideid < b.rideid
WHERE a.starttime < a.endtime AND b.starttime < b.endtime
  AND a.starttime < b.endtime AND b.starttime < a.endtime
