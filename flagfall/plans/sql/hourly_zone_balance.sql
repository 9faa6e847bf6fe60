WITH movements AS (
    SELECT pulocationid AS locationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        -1 AS change
    FROM yellow_trips
    UNION ALL
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM yellow_trips
)
SELECT
    locationid,
    hour_start,
    count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals,
    sum(sum(change)) OVER (
        PARTITION BY locationid, hour_start::DATE ORDER BY hour_start
    )::BIGINT AS day_balance
FROM movements
WHERE locationid IS NOT NULL AND hour_start IS NOT NULL
GROUP BY locationid, hour_start
