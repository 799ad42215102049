-- uses: wide_facts, rider_states
SELECT trim(nullif(regexp_extract(address, '[0-9]{4} ([A-Za-z ]+)', 1), '')) AS residence_city,
       count(*) AS ride_count
FROM wide_facts JOIN rider_states USING (clientid)
WHERE updateid IS NULL
GROUP BY ALL
