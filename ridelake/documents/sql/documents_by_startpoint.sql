-- uses: archive_elements
SELECT startpoint, count(*) AS ride_count FROM archive_elements GROUP BY ALL
