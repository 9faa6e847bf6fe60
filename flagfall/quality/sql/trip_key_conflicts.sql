WITH keyed AS (
    SELECT
        service,
        pickup_month,
        count(*) AS n,
        count(DISTINCT (
            passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, payment_type,
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            total_amount, congestion_surcharge, airport_fee, ehail_fee, trip_type
        )) AS variants
    FROM trips
    GROUP BY service, pickup_month, vendorid, pickup_at, dropoff_at, pulocationid, dolocationid
)
SELECT
    service,
    pickup_month,
    sum(n)::BIGINT AS trips,
    count(*) AS trip_keys,
    count(*) FILTER (n > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys
FROM keyed
GROUP BY ALL
