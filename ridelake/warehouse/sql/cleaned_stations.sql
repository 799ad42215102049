WITH raw AS (
    SELECT stationid,
           zipcode,
           coalesce(nullif(gpscoord, ''), '(0,0)') AS station_coordinates,
           [coalesce(nullif(street || ' ' || coalesce(number, ''), ''), 'Onbekend'),
            coalesce(nullif(district, ''), 'Onbekend'),
            coalesce(nullif(type, ''), 'Onbekend'),
            coalesce(nullif(zipcode, ''), '0000')] AS texts
    FROM stations
), stripped AS (
    SELECT *,
           [regexp_replace(text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
            FOR text IN texts] AS bare
    FROM raw
), titled AS (
    SELECT *,
           [coalesce(array_to_string(
                [upper(run[1]) || lower(run[2:])
                 FOR run IN regexp_extract_all(text, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')], ''), '')
            FOR text IN bare] AS names
    FROM stripped
)
SELECT stationid,
       zipcode,
       names[1] AS station_address,
       bare[4] AS station_zipcode,
       names[2] AS station_district,
       station_coordinates,
       names[3] AS station_type
FROM titled
