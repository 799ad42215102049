-- Every state that a rider has been in. The rows of riders come before all changes.
SELECT DISTINCT
       userid AS clientid,
       coalesce(changed_at, '-infinity') AS changed_at,
       updateid,
       name,
       regexp_replace(concat(street, ' ', number, chr(10), zipcode, ' ', city),
                      '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS address,
       country_code
FROM (SELECT * FROM riders UNION ALL BY NAME SELECT * FROM rider_updates)
