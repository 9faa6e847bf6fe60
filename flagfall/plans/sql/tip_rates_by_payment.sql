SELECT
    service,
    borough,
    payment_type,
    count(*) AS trips,
    count(*) FILTER (tip_cents > 0) AS tipped_trips,
    sum(tip_cents) / sum(fare_cents) AS tip_rate,
    max(tip_cents) / 100 AS max_tip
FROM trips
JOIN zones ON pulocationid = locationid
WHERE fare_cents > 0 AND tip_cents >= 0
GROUP BY ALL
