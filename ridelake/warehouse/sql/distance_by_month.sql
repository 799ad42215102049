-- uses: wide_facts
SELECT month, sum(distance)::DECIMAL(20, 2) AS distance_travelled FROM wide_facts GROUP BY ALL
