-- uses: corrected_client_versions, first_client_versions
SELECT v.* EXCLUDE (overwritten),
       CASE WHEN f.clientid IS NULL THEN 'added'
            WHEN NOT v.scd_active THEN 'closed'
            WHEN v.address IS DISTINCT FROM f.address THEN 'corrected'
            ELSE 'unchanged' END AS change
FROM corrected_client_versions v
LEFT JOIN first_client_versions f
       ON f.clientid = v.clientid
      AND f.scd_version = v.scd_version
      AND f.subscription_type IS NOT DISTINCT FROM v.subscription_type
