SELECT
    service, coalesce(pickup_month, 'unknown') AS pickup_month, file_month, vendorid, pickup_at,
    dropoff_at, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid,
    dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee, ehail_fee, trip_type
FROM trips
