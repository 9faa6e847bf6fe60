SELECT
    file_id,
    index,
    outcome = 'good' AS is_good,
    trip.pickup_at,
    trip.dropoff_at,
    trip.pulocationid,
    trip.dolocationid,
    trip.trip_distance,
    trip.total_amount
FROM csv_trips
WHERE index < 5
