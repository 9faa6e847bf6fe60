WITH counted AS (
    SELECT
        vendorid,
        pickup_at,
        dropoff_at,
        pulocationid,
        dolocationid,
        abs(total_cents) AS amount_cents,
        count(*) FILTER (total_cents > 0) AS charges,
        count(*) FILTER (total_cents < 0) AS reversals
    FROM trips
    WHERE service = 'yellow'
    GROUP BY ALL
)
SELECT *, least(charges, reversals) AS cancelled, reversals - cancelled AS open_reversals
FROM counted
WHERE reversals > 0
