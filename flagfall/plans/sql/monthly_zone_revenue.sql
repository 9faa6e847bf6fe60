WITH months AS (
    SELECT
        service,
        pickup_month,
        date_trunc('month', pickup_at) AS month_start,
        label,
        count(*) AS n,
        sum(fare_cents) AS fares,
        sum(tip_cents) AS tips,
        sum(round(tolls_amount * 100)::BIGINT) AS tolls,
        sum(total_cents) AS totals
    FROM trips
    JOIN zones ON pulocationid = locationid
    WHERE pickup_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.service,
    m.pickup_month,
    m.label AS pickup_loc,
    m.n AS trips,
    m.fares / 100 AS fare_amount,
    m.tips / 100 AS tip_amount,
    m.tolls / 100 AS tolls_amount,
    m.totals / 100 AS total_amount,
    (m.totals - earlier.totals) / 100 AS total_change
FROM months m
LEFT JOIN months earlier
    ON m.service = earlier.service
    AND m.label = earlier.label
    AND m.month_start = earlier.month_start + INTERVAL 1 MONTH
