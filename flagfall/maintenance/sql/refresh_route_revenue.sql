SELECT
    lpep_pickup_datetime::DATE AS pickup_date,
    p.label AS pickup_loc,
    d.label AS dropoff_loc,
    count(*) AS trips,
    sum(round(total_amount * 100)::BIGINT) / 100 AS total_amount
FROM corrected_green
JOIN zones p ON pulocationid = p.locationid
JOIN zones d ON dolocationid = d.locationid
GROUP BY ALL
