WITH days AS (
    SELECT
        vendorid,
        received_at::DATE AS received_date,
        count(*) AS n,
        list_sort(list(date_diff('second', tpep_dropoff_datetime, received_at))) AS sorted
    FROM yellow_feed
    WHERE tpep_dropoff_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    vendorid,
    received_date,
    n AS messages,
    sorted[(n + 99) // 100] AS p01_seconds,
    sorted[(50 * n + 99) // 100] AS p50_seconds,
    sorted[(90 * n + 99) // 100] AS p90_seconds,
    sorted[(99 * n + 99) // 100] AS p99_seconds
FROM days
