-- uses: archive_elements
SELECT * EXCLUDE (position, ended) FROM archive_elements
