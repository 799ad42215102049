-- uses: wide_facts
SELECT month,
       day_of_month,
       ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1] AS season,
       count(*) AS ride_count
FROM wide_facts
GROUP BY ALL
