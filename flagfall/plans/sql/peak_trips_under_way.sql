WITH changes AS (
    SELECT
        service,
        unnest([pickup_at, dropoff_at, dropoff_at::DATE::TIMESTAMP]) AS instant,
        unnest([1, -1, 0]) AS change
    FROM trips
    WHERE seconds BETWEEN 1 AND 86400
),
levels AS (
    SELECT service, instant, sum(sum(change)) OVER (PARTITION BY service ORDER BY instant) AS level
    FROM changes
    GROUP BY service, instant
)
SELECT service, instant::DATE AS trip_date, level::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY service, trip_date ORDER BY level DESC, instant) = 1
