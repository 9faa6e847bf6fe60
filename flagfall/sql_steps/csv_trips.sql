-- The records of trip files; trip holds the declared columns, which are null in a bad line.
SELECT
    r.*,
    v.refused,
    struct_pack(
        vendorid := text['VendorID']::BIGINT,
        pickup_at := text[if(r.profile = 'green', 'l', 't') || 'pep_pickup_datetime']::TIMESTAMP,
        dropoff_at := text[if(r.profile = 'green', 'l', 't') || 'pep_dropoff_datetime']::TIMESTAMP,
        passenger_count := text['passenger_count']::BIGINT,
        trip_distance := text['trip_distance']::DOUBLE,
        ratecodeid := text['RatecodeID']::BIGINT,
        store_and_fwd_flag := text['store_and_fwd_flag'],
        pulocationid := text['PULocationID']::BIGINT,
        dolocationid := text['DOLocationID']::BIGINT,
        payment_type := text['payment_type']::BIGINT,
        fare_amount := text['fare_amount']::DOUBLE,
        extra := text['extra']::DOUBLE,
        mta_tax := text['mta_tax']::DOUBLE,
        tip_amount := text['tip_amount']::DOUBLE,
        tolls_amount := text['tolls_amount']::DOUBLE,
        improvement_surcharge := text['improvement_surcharge']::DOUBLE,
        total_amount := text['total_amount']::DOUBLE,
        congestion_surcharge := text['congestion_surcharge']::DOUBLE
    ) AS trip
FROM csv_records r
JOIN csv_verdicts v USING (file_id)
WHERE r.profile <> 'zones'
