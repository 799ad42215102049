-- Every delivered line with its fields and status.
WITH layouts(file_name, header, key_fields, time_fields) AS (
    VALUES ('stations.csv', 'stationid,objectid,stationnr,type,street,number,zipcode,district,'
                            || 'gpscoord,additionalinfo,labelid,cityid', [1, 8], []::INT[]),
           ('locks.csv', 'lockid,stationid,stationlocknr', [1, 2], []),
           ('vehicles.csv', 'vehicleid,serialnumber,vehicletype,city,lastmaintenanceon', [1], [5]),
           ('users.csv', 'userid,email,street,number,zipcode,city,country_code', [1], []),
           ('rides.csv', 'rideid,starttime,endtime,startlockid,endlockid,vehicleid,userid',
            [1], [2, 3])
), pieces AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
    FROM graph_lines LEFT JOIN layouts USING (file_name)
), split AS (
    SELECT *,
           [if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), nullif(piece, ''))
            FOR piece IN raw] AS fields
    FROM pieces
)
SELECT lineid,
       file_name,
       fields,
       CASE WHEN header IS NULL THEN 'unknown_file'
            WHEN line = header THEN 'header'
            WHEN array_to_string(raw, ',') <> line OR len(raw) <> len(string_split(header, ','))
                 THEN 'malformed'
            WHEN list_count(list_select(fields, key_fields)) < len(key_fields) THEN 'missing_key'
            WHEN list_count(list_select(fields, time_fields)) > list_count(
                     [TRY_CAST(regexp_extract(
                          text, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
                          AS TIMESTAMP)
                      FOR text IN list_select(fields, time_fields)]) THEN 'bad_time'
            ELSE 'ok' END AS status
FROM split
