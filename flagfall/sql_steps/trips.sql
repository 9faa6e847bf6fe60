-- Both services under common names, with the values that most reports derive.
SELECT
    *,
    pickup_at::DATE AS pickup_date,
    strftime(pickup_at, '%Y-%m') AS pickup_month,
    date_diff('second', pickup_at, dropoff_at) AS seconds,
    round(fare_amount * 100)::BIGINT AS fare_cents,
    round(tip_amount * 100)::BIGINT AS tip_cents,
    round(total_amount * 100)::BIGINT AS total_cents
FROM (
    SELECT 'yellow' AS service,
        * RENAME (tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at)
    FROM yellow
    UNION ALL BY NAME
    SELECT 'green' AS service,
        * RENAME (lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at)
    FROM green
)
