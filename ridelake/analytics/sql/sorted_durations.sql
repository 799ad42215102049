-- uses: placed_rides
SELECT biketypedescription AS bike_type,
       year(starttime) AS year,
       list(seconds ORDER BY seconds) AS durations
FROM placed_rides
LEFT JOIN vehicles USING (vehicleid)
LEFT JOIN bikelots USING (bikelotid)
LEFT JOIN bike_types USING (biketypeid)
WHERE seconds IS NOT NULL
GROUP BY ALL
