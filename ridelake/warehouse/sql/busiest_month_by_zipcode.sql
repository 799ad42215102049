-- uses: wide_facts
SELECT station_zipcode, month_name AS month, count(*) AS no_of_rides
FROM wide_facts f
GROUP BY station_zipcode, f.month, month_name
QUALIFY row_number() OVER (PARTITION BY station_zipcode ORDER BY count(*) DESC, f.month) = 1
