-- uses: replayed_client_versions
SELECT * FROM replayed_client_versions WHERE clientid = 1
