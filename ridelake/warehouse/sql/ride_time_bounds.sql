SELECT max(starttime) AS max_starttime, min(starttime) AS min_starttime
FROM rides
