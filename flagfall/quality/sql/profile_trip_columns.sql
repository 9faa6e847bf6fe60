WITH services AS (
    SELECT 'yellow' AS service, * FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service, * FROM green_trips
)
SELECT
    service,
    file_month,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count,
    count(DISTINCT value) FILTER (NOT isnan(value)) AS distinct_count,
    min(value) FILTER (NOT isnan(value)) AS min_value,
    max(value) FILTER (NOT isnan(value)) AS max_value
FROM services UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type, trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge
))
GROUP BY ALL
