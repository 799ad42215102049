-- uses: archive_elements
SELECT rideid,
       count(*) AS copies,
       min(file_name) AS first_file,
       max(file_name) AS last_file,
       concat_ws(',',
                 if(count(DISTINCT [startpoint]) > 1, 'startpoint', NULL),
                 if(count(DISTINCT [endpoint]) > 1, 'endpoint', NULL),
                 if(count(DISTINCT [starttime]) > 1, 'starttime', NULL),
                 if(count(DISTINCT [endtime]) > 1, 'endtime', NULL),
                 if(count(DISTINCT [vehicle_info]) > 1, 'vehicle_info', NULL)) AS differing_fields
FROM archive_elements
WHERE rideid IS NOT NULL
GROUP BY rideid
HAVING count(*) > 1
