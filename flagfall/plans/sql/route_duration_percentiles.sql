WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n, list(seconds ORDER BY seconds) AS sorted
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds BETWEEN 1 AND 86400
    GROUP BY ALL
)
SELECT
    pulocationid,
    dolocationid,
    n AS trips,
    sorted[(50 * n + 99) // 100] AS p50_seconds,
    sorted[(90 * n + 99) // 100] AS p90_seconds,
    sorted[(99 * n + 99) // 100] AS p99_seconds
FROM routes
