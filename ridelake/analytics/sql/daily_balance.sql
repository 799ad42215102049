-- uses: station_hourly_flow
WITH days AS (
    SELECT stationid, hour_start::DATE AS date,
           sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals
    FROM station_hourly_flow
    GROUP BY ALL
)
SELECT *,
       arrivals - departures AS net,
       (sum(arrivals - departures) OVER (PARTITION BY stationid ORDER BY date))::BIGINT
           AS running_net
FROM days
