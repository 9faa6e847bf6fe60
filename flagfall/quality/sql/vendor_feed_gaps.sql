WITH neighbours AS (
    SELECT
        service,
        vendorid,
        lag(pickup_at) OVER (PARTITION BY service, vendorid ORDER BY pickup_at) AS gap_start,
        pickup_at AS gap_end
    FROM trips
    WHERE vendorid IS NOT NULL AND pickup_date BETWEEN '2025-09-01' AND '2025-12-31'
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM neighbours
WHERE gap_seconds > 6 * 3600
