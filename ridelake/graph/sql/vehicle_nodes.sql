-- uses: usable_lines
SELECT DISTINCT id AS vehicle_id, node[2] AS serial_number, node[3] AS type, node[4] AS city,
       node[5]::TIMESTAMP AS last_maintenance
FROM usable_lines
WHERE file_name = 'vehicles.csv'
