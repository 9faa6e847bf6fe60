WITH weekdays AS (
    SELECT isodow(DATE '2025-09-01' + range::INT)::INT AS pickup_weekday, count(*) AS dates
    FROM range(122)
    GROUP BY ALL
)
SELECT
    pulocationid,
    pickup_weekday,
    hour(pickup_at)::INT AS pickup_hour,
    count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers,
    count(*) / any_value(dates) AS trips_per_day
FROM trips
JOIN weekdays ON isodow(pickup_at) = pickup_weekday
WHERE pulocationid IS NOT NULL AND pickup_date BETWEEN '2025-09-01' AND '2025-12-31'
GROUP BY ALL
