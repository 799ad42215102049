-- uses: cleaned_stations
SELECT lockid, stationlocknr AS station_lock_nr, s.* EXCLUDE (stationid, zipcode)
FROM station_locks l
JOIN cleaned_stations s ON s.stationid = l.stationid
UNION ALL
SELECT NULL, NULL, 'Geen locatie', '0000', 'Onbekend', '(0,0)', 'Geen slot'
