SELECT pickup_month, pickup_loc, dropoff_loc, tip_amount, pickup_at
FROM routed_trips
WHERE service = 'yellow' AND pickup_at IS NOT NULL AND tip_amount IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pickup_month, pickup_loc ORDER BY tip_amount DESC, dropoff_loc, pickup_at
) = 1
