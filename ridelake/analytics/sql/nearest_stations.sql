-- uses: readable_points
WITH ends AS (
    SELECT rideid, lat, lon FROM rides JOIN readable_points ON point = endpoint
    WHERE endlockid IS NULL
), sites AS (
    SELECT stationid, district, lat, lon FROM stations JOIN readable_points ON point = gpscoord
), nearby AS (
    SELECT rideid, stationid, district,
           round(2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.lon - a.lon) / 2), 2)))))::INT AS distance_m
    FROM ends a JOIN sites b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE distance_m <= 500
)
SELECT rideid, stationid, district, distance_m
FROM ends LEFT JOIN nearby USING (rideid)
QUALIFY row_number() OVER (PARTITION BY rideid ORDER BY distance_m, stationid) = 1
