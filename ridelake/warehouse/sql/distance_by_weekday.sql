-- uses: wide_facts
SELECT day_of_week, weekday AS day, sum(distance)::DECIMAL(20, 2) AS distance_travelled
FROM wide_facts
GROUP BY ALL
