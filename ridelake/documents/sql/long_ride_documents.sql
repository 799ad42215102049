-- uses: archive_elements
SELECT rideid, startpoint, endpoint, starttime, endtime,
       epoch_ms(date_trunc('millisecond', ended)) - epoch_ms(date_trunc('millisecond', starttime))
           AS duration_ms
FROM archive_elements
WHERE duration_ms > 3600000
