SELECT
    pickup_at, pickup_date, pulocationid, dolocationid, pickup_loc, dropoff_loc,
    pickup_service_zone, dropoff_service_zone, trip_distance, tip_amount, total_amount
FROM routed_trips
WHERE service = 'yellow'
