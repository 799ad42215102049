-- The clients to whom a merge on 2022-01-01 adds rows.
-- uses: first_client_versions, merged_client_versions
SELECT clientid, max(scd_version) = 1 AS is_new
FROM merged_client_versions ANTI JOIN first_client_versions USING (clientid, scd_version)
GROUP BY clientid
