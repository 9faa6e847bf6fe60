WITH bills AS (
    SELECT
        service,
        vendorid,
        total_cents - list_sum([round(coalesce(charge, 0) * 100)::BIGINT FOR charge IN [
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, ehail_fee
        ]])::BIGINT AS difference_cents
    FROM trips
)
SELECT *, count(*) AS trips FROM bills WHERE difference_cents <> 0 GROUP BY ALL
