-- uses: usable_lines
SELECT DISTINCT id AS station_id, fields[8] AS district, node[4] AS type, node[5] AS street,
       node[6] AS number, node[7] AS zipcode, node[9] AS gps_coord, node[10] AS additional_info
FROM usable_lines
WHERE file_name = 'stations.csv'
