-- uses: wide_facts
SELECT year::INT AS year, month::INT AS month, station_zipcode,
       count(*) AS ride_count, min(date) AS first_date, max(date) AS last_date
FROM wide_facts
GROUP BY ALL
