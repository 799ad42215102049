-- The facts of a first load, with their day, weather and start station.
-- uses: measured_rides
SELECT * FROM measured_rides WHERE has_client
