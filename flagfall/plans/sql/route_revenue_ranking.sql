WITH routes AS (
    SELECT pickup_loc, dropoff_loc, coalesce(sum(total_cents), 0) AS cents
    FROM routed_trips
    WHERE service = 'yellow'
    GROUP BY ALL
)
SELECT
    pickup_loc,
    dropoff_loc,
    cents / 100 AS total_amount,
    rank() OVER (ORDER BY cents DESC) AS revenue_rank,
    sum(cents) OVER (ORDER BY cents DESC) / nullif(sum(cents) OVER (), 0) AS cumulative_share
FROM routes
