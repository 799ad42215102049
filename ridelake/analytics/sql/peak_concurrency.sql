WITH lasting AS (
    SELECT starttime, endtime FROM rides WHERE starttime < endtime
), changes(instant, change) AS (
    SELECT starttime, 1 FROM lasting
    UNION ALL SELECT endtime, -1 FROM lasting
    UNION ALL SELECT unnest(generate_series(min(starttime)::DATE, max(endtime), INTERVAL 1 DAY)), 0
              FROM lasting
), levels AS (
    SELECT DISTINCT instant, (sum(change) OVER (ORDER BY instant))::BIGINT AS under_way FROM changes
)
SELECT instant::DATE AS date, under_way AS peak_rides, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY under_way DESC, instant) = 1
