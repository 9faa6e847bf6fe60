WITH calendar AS (
    SELECT locationid, DATE '2025-09-01' + unnest(range(122))::INT AS day FROM taxi_zones
)
SELECT
    locationid,
    day AS pickup_date,
    count(service) AS trips,
    coalesce(sum(total_cents), 0) / 100 AS total_amount,
    sum(coalesce(sum(total_cents), 0)) OVER (
        PARTITION BY locationid ORDER BY day RANGE INTERVAL 6 DAY PRECEDING
    ) / 100 AS total_amount_7d
FROM calendar
LEFT JOIN trips ON locationid = pulocationid AND day = pickup_date
GROUP BY locationid, day
