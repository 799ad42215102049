-- uses: usable_lines
WITH nodes AS (SELECT DISTINCT file_name AS kind, id FROM usable_lines)
SELECT lineid, r.id AS ride_id,
       fields[2]::TIMESTAMP AS start_time, fields[3]::TIMESTAMP AS end_time,
       s.id AS start_lock_id, e.id AS end_lock_id, v.id AS vehicle_id, u.id AS user_id
FROM usable_lines r
LEFT JOIN nodes s ON s.kind = 'locks.csv' AND s.id = fields[4]
LEFT JOIN nodes e ON e.kind = 'locks.csv' AND e.id = fields[5]
LEFT JOIN nodes v ON v.kind = 'vehicles.csv' AND v.id = fields[6]
LEFT JOIN nodes u ON u.kind = 'users.csv' AND u.id = fields[7]
WHERE file_name = 'rides.csv'
