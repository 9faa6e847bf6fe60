SELECT dropoff_loc, tip_amount
FROM routed_trips
WHERE service = 'green' AND file_month = '2025-11'
    AND pickup_month = '2025-11' AND pickup_zone = 'Tarrow Quay'
ORDER BY tip_amount DESC NULLS LAST, dropoff_loc
LIMIT 1
