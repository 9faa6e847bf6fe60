SELECT
    service,
    pickup_date,
    row_number() OVER (
        PARTITION BY service, pickup_date ORDER BY sum(total_cents) DESC NULLS LAST, label
    )::INT AS place,
    label AS pickup_loc,
    count(*) AS trips,
    sum(total_cents) / 100 AS total_amount
FROM trips
JOIN zones ON pulocationid = locationid
WHERE pickup_at IS NOT NULL
GROUP BY service, pickup_date, label
QUALIFY place <= 3
