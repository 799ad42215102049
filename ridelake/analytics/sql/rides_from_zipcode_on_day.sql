-- uses: placed_rides
SELECT rideid, starttime, endtime, startlockid, endlockid
FROM placed_rides
WHERE zipcode = '2660' AND starttime::DATE = DATE '2022-11-27'
