-- uses: wide_facts
SELECT period_start, period_end, sum(distance)::DECIMAL(20, 2) AS total_distance
FROM (VALUES (DATE '2021-03-01', DATE '2021-04-30'),
             (DATE '2021-07-01', DATE '2021-08-31')) periods(period_start, period_end)
LEFT JOIN wide_facts ON date BETWEEN period_start AND period_end
GROUP BY ALL
