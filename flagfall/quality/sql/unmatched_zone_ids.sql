WITH sides AS (
    SELECT
        service,
        unnest(['pickup', 'dropoff']) AS side,
        unnest([pulocationid, dolocationid]) AS locationid,
        total_cents
    FROM trips
)
SELECT service, side, locationid, count(*) AS trips, sum(total_cents) / 100 AS total_amount
FROM sides
ANTI JOIN taxi_zones USING (locationid)
GROUP BY ALL
