-- uses: usable_lines
SELECT DISTINCT id AS lock_id, fields[2] AS station_id, node[3] AS station_lock_nr,
       fields[2] NOT IN (SELECT id FROM usable_lines WHERE file_name = 'stations.csv')
           AS bare_station
FROM usable_lines
WHERE file_name = 'locks.csv'
