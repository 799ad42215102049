-- uses: archive_elements
SELECT * EXCLUDE (file_name, position, ended)
FROM archive_elements
WHERE list_contains(
    [kind.biketypedescription
     FOR kind IN flatten([lot.bike_type FOR lot IN flatten([v.bike_lot FOR v IN vehicle_info])])],
    'E-Bike')
