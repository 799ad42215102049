-- uses: usable_lines
SELECT DISTINCT id AS user_id, node[2] AS email, node[3] AS street, node[4] AS number,
       node[5] AS zipcode, node[6] AS city, node[7] AS country_code
FROM usable_lines
WHERE file_name = 'users.csv'
