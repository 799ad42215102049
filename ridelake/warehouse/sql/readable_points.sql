-- Every readable point text that occurs, with its coordinates.
WITH texts AS (
    SELECT gpscoord AS point FROM stations
    UNION SELECT startpoint FROM rides
    UNION SELECT endpoint FROM rides
    UNION SELECT '(0,0)'
)
SELECT point,
       TRY_CAST(trim(split_part(point, ',', 1), '( ') AS DOUBLE) AS lat,
       TRY_CAST(trim(split_part(point, ',', 2), ') ') AS DOUBLE) AS lon
FROM texts
WHERE regexp_full_match(point, '\( *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *\)')
  AND abs(lat) <= 90 AND abs(lon) <= 180
