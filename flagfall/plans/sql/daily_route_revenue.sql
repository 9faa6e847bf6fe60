SELECT pickup_date, sum(total_cents) / 100 AS total_amount, pickup_loc, dropoff_loc
FROM routed_trips
WHERE service = 'green' AND file_month = '2025-11'
GROUP BY ALL
