-- uses: sliced_documents
SELECT date_trunc('month', starttime)::DATE AS month,
       count(*) AS documents,
       count(DISTINCT rideid) AS ride_count,
       count(vehicle_info) AS with_vehicle,
       count(vehicle_info[1].bike_lot[1].bike_type) AS with_bike_type,
       min(starttime) AS first_start,
       max(starttime) AS last_start
FROM sliced_documents
GROUP BY ALL
