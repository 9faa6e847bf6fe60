-- The trips between known zones, with both zones' names.
SELECT
    t.*,
    p.label AS pickup_loc,
    p.borough AS pickup_borough,
    p.zone AS pickup_zone,
    p.service_zone AS pickup_service_zone,
    d.label AS dropoff_loc,
    d.borough AS dropoff_borough,
    d.service_zone AS dropoff_service_zone
FROM trips t
JOIN zones p ON t.pulocationid = p.locationid
JOIN zones d ON t.dolocationid = d.locationid
