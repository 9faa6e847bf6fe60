WITH measured AS (
    SELECT *, round(trip_distance * 100)::BIGINT AS distance
    FROM trips
    WHERE service = 'yellow' AND trip_distance IS NOT NULL
),
quartiles AS (
    SELECT
        pulocationid,
        dolocationid,
        list(distance ORDER BY distance)[(count(*) + 3) // 4] AS low,
        list(distance ORDER BY distance)[(3 * count(*) + 3) // 4] AS high
    FROM measured
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT pulocationid, dolocationid, pickup_at, trip_distance, low / 100 AS q1, high / 100 AS q3
FROM measured
JOIN quartiles USING (pulocationid, dolocationid)
WHERE distance NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
