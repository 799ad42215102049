-- uses: reported_hours
SELECT 1 AS intercept,
       temp_k - 273.15 AS temp_c,
       weather_type = 'onaangenaam' AS unpleasant,
       isodow(hour_start) > 5 AS weekend,
       hour(hour_start) IN (7, 8, 16, 17) AS rush_hour,
       rides
FROM reported_hours
