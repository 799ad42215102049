-- uses: archive_elements
SELECT * EXCLUDE (file_name, position, ended)
FROM archive_elements
WHERE starttime >= '2015-09-22' AND starttime < '2019-01-23'
ORDER BY starttime, rideid NULLS LAST
LIMIT 10
