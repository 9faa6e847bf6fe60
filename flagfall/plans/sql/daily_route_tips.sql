SELECT
    pickup_date,
    sum(total_cents) / 100 AS total_amount,
    sum(tip_cents) / 100 AS total_tip_amount,
    pickup_loc,
    dropoff_loc
FROM routed_trips
WHERE service = 'green' AND file_month = '2025-11'
    AND pickup_loc = 'Orvane | Tarrow Quay'
    AND pickup_date BETWEEN '2025-11-01' AND '2025-12-01'
GROUP BY ALL
