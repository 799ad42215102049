-- uses: archive_elements
SELECT rideid, count(*) OVER (PARTITION BY rideid) AS copies, file_name,
       startpoint, endpoint, starttime, endtime, vehicle_info[1].vehicleid AS vehicleid
FROM archive_elements
WHERE rideid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rideid ORDER BY file_name, position) = 1
