SELECT pickup_date AS pickup_day, trip_distance AS max_trip_distance
FROM trips
WHERE service = 'green' AND file_month = '2025-11' AND trip_distance < 100 AND pickup_at IS NOT NULL
ORDER BY trip_distance DESC, pickup_date
LIMIT 1
