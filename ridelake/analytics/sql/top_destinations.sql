-- uses: placed_rides
WITH counts AS (
    SELECT start_stationid AS stationid, hour(starttime)::INT AS hour,
           end_district AS destination_district, count(*) AS ride_count
    FROM placed_rides
    WHERE starttime IS NOT NULL AND start_stationid IS NOT NULL AND end_district IS NOT NULL
      AND startlockid <> endlockid
    GROUP BY ALL
)
SELECT *,
       (sum(ride_count) OVER slot)::BIGINT AS total_rides,
       ride_count / sum(ride_count) OVER slot AS share
FROM counts
WINDOW slot AS (PARTITION BY stationid, hour)
QUALIFY row_number() OVER (slot ORDER BY ride_count DESC, destination_district) = 1
