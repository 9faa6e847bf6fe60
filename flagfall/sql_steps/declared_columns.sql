-- The type that each profile declares for a header name.
WITH trip_profiles(profile, prefix) AS (VALUES ('yellow', 'tpep'), ('green', 'lpep'))
SELECT profile, 'bigint' AS data_type, unnest([
    'VendorID', 'passenger_count', 'RatecodeID', 'PULocationID', 'DOLocationID', 'payment_type'
]) AS name
FROM trip_profiles
UNION ALL
SELECT profile, 'double', unnest([
    'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
    'improvement_surcharge', 'total_amount', 'congestion_surcharge'
])
FROM trip_profiles
UNION ALL
SELECT profile, 'string', 'store_and_fwd_flag' FROM trip_profiles
UNION ALL
SELECT profile, 'timestamp_ntz', prefix || unnest(['_pickup_datetime', '_dropoff_datetime'])
FROM trip_profiles
UNION ALL
SELECT 'zones', 'bigint', 'LocationID'
UNION ALL
SELECT 'zones', 'string', unnest(['Borough', 'Zone', 'service_zone'])
