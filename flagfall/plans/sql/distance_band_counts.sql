SELECT
    service,
    pickup_month,
    CASE
        WHEN trip_distance IS NULL THEN 'unknown'
        WHEN trip_distance <= 1 THEN 'up_to_1'
        WHEN trip_distance <= 3 THEN 'up_to_3'
        WHEN trip_distance <= 10 THEN 'up_to_10'
        WHEN trip_distance < 100 THEN 'under_100'
        ELSE 'from_100'
    END AS band,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY service, pickup_month) AS share
FROM trips
WHERE pickup_at IS NOT NULL
GROUP BY service, pickup_month, band
