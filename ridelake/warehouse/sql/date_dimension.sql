-- One row per 24-hour step from the first ride start to the last.
SELECT row_number() OVER (ORDER BY step) AS date_sk,
       step::DATE AS date,
       day(step)::SMALLINT AS day_of_month,
       month(step)::SMALLINT AS month,
       year(step)::SMALLINT AS year,
       (isodow(step) - 1)::SMALLINT AS day_of_week,
       dayofyear(step)::SMALLINT AS day_of_year,
       dayname(step) AS weekday,
       monthname(step) AS month_name,
       quarter(step)::SMALLINT AS quarter
FROM (SELECT unnest(generate_series(min(starttime), max(starttime), INTERVAL 24 HOUR)) AS step
      FROM rides)
