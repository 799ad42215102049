-- uses: wide_facts, lock_dimension
SELECT lockid, station_address, 2 * count(*) AS usage_count
FROM (SELECT ride_sk, start_lockid AS lockid FROM wide_facts
      UNION SELECT ride_sk, end_lockid FROM wide_facts)
JOIN lock_dimension USING (lockid)
GROUP BY ALL
