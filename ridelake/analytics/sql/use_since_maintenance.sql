-- uses: placed_rides
WITH totals AS (
    SELECT v.vehicleid, biketypedescription AS bike_type,
           count(rideid) AS ride_count, coalesce(sum(seconds), 0)::BIGINT AS ride_seconds
    FROM vehicles v
    LEFT JOIN bikelots USING (bikelotid)
    LEFT JOIN bike_types USING (biketypeid)
    LEFT JOIN placed_rides r ON r.vehicleid = v.vehicleid AND starttime <= endtime
                            AND starttime > coalesce(lastmaintenanceon, '-infinity')
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY bike_type ORDER BY ride_seconds DESC) AS wear_rank FROM totals
