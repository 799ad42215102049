-- uses: judged_rides
SELECT rideid, reason FROM judged_rides WHERE reason IS NOT NULL
