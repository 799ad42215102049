-- uses: merged_client_versions
WITH moving AS (
    SELECT *, clientid = 1 AND scd_active
              AND bool_or(scd_active AND address IS DISTINCT FROM 'Teststraat 123, 2610 Wilrijk')
                  OVER (PARTITION BY clientid) AS moves
    FROM merged_client_versions
)
SELECT * EXCLUDE (moves) REPLACE (if(moves, DATE '2023-09-15', scd_end) AS scd_end,
                                  scd_active AND NOT moves AS scd_active),
       if(moves, 'closed', 'unchanged') AS change
FROM moving
UNION ALL
SELECT * EXCLUDE (moves) REPLACE ('Teststraat 123, 2610 Wilrijk' AS address,
                                  DATE '2023-09-15' AS scd_start,
                                  DATE '2040-01-01' AS scd_end,
                                  scd_version + 1 AS scd_version,
                                  DATE '2023-09-15' AS last_ride_date),
       'added'
FROM moving
WHERE moves
