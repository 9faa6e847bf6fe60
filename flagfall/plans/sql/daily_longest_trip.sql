SELECT pickup_date AS pickup_day, max(trip_distance) AS max_trip_distance
FROM trips
WHERE service = 'green' AND file_month = '2025-11' AND trip_distance < 100
GROUP BY ALL
