-- The ok lines, each with the fields of the first line that has the same id.
-- uses: checked_lines
SELECT lineid, file_name, fields, fields[1] AS id,
       first_value(fields) OVER (PARTITION BY file_name, fields[1] ORDER BY lineid) AS node
FROM checked_lines
WHERE status = 'ok'
