-- Every document of the well-formed archive files, with its position and both times read.
WITH files AS (
    SELECT file_name, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS elements
    FROM ride_archive
), objects AS (
    SELECT file_name, generate_subscripts(elements, 1) AS position, unnest(elements) AS element
    FROM files
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN elements])
), fields AS (
    SELECT file_name, position, unnest(from_json(element, '{
        "rideid": "BIGINT", "startpoint": "VARCHAR", "endpoint": "VARCHAR",
        "starttime": "VARCHAR", "endtime": "VARCHAR",
        "vehicle_info": [{"vehicleid": "BIGINT", "serialnumber": "VARCHAR",
            "bike_lot": [{"bikelotid": "BIGINT", "deliverydate": "DATE",
                "bike_type": [{"biketypeid": "BIGINT", "biketypedescription": "VARCHAR"}]}]}]}'))
    FROM objects
), timed AS (
    SELECT *,
           [TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
                     AS TIMESTAMP)
            FOR text IN [starttime, endtime]] AS times
    FROM fields
)
SELECT * EXCLUDE (times) REPLACE (times[1] AS starttime), times[2] AS ended
FROM timed
