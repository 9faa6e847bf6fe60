WITH resent AS (
    SELECT * EXCLUDE (resend_id, issued_at) FROM winning_resends
),
stored AS (
    SELECT g AS trip, 1 AS one FROM (SELECT * EXCLUDE (file_id, file_month) FROM green) g
),
compared AS (
    SELECT
        r,
        count(one) AS replaced,
        bool_and(trip IS NOT DISTINCT FROM r) AS is_unchanged,
        coalesce(sum(round(trip.total_amount * 100)::BIGINT), 0) AS old_cents
    FROM resent r
    LEFT JOIN stored
        ON trip.vendorid IS NOT DISTINCT FROM r.vendorid
        AND trip.lpep_pickup_datetime IS NOT DISTINCT FROM r.lpep_pickup_datetime
        AND trip.lpep_dropoff_datetime IS NOT DISTINCT FROM r.lpep_dropoff_datetime
        AND trip.pulocationid IS NOT DISTINCT FROM r.pulocationid
        AND trip.dolocationid IS NOT DISTINCT FROM r.dolocationid
    GROUP BY r
)
SELECT
    strftime(r.lpep_pickup_datetime, '%Y-%m') AS pickup_month,
    CASE
        WHEN replaced = 0 THEN 'inserted'
        WHEN is_unchanged THEN 'unchanged'
        ELSE 'corrected'
    END AS effect,
    count(*) AS trip_keys,
    sum(replaced)::BIGINT AS replaced_rows,
    sum(coalesce(round(r.total_amount * 100)::BIGINT, 0) - old_cents) / 100 AS total_change
FROM compared
GROUP BY ALL
