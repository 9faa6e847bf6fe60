WITH flows AS (
    SELECT
        pickup_borough,
        dropoff_borough,
        count(*) FILTER (service = 'yellow') AS yellow_count,
        count(*) FILTER (service = 'green') AS green_count,
        count(*) AS n
    FROM routed_trips
    GROUP BY ALL
)
SELECT f.* EXCLUDE (n), f.green_count / f.n AS green_share, f.n - coalesce(back.n, 0) AS net_trips
FROM flows f
LEFT JOIN flows back
    ON f.pickup_borough IS NOT DISTINCT FROM back.dropoff_borough
    AND f.dropoff_borough IS NOT DISTINCT FROM back.pickup_borough
