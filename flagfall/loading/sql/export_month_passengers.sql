SELECT day(pickup_at) AS day, sum(passenger_count)::BIGINT AS num_passengers, 9::BIGINT AS month
FROM trips
WHERE service = 'yellow' AND pickup_month = '2025-09'
GROUP BY ALL
