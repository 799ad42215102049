WITH visits AS (
    SELECT userid, starttime,
           date_trunc('month', min(starttime) OVER (PARTITION BY userid))::DATE AS cohort_month
    FROM rides JOIN subscriptions USING (subscriptionid)
    WHERE starttime IS NOT NULL AND userid IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT userid) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, starttime)::INT AS months_since,
       count(DISTINCT userid) AS active_riders,
       cohort_size,
       count(DISTINCT userid) / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
