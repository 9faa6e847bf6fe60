SELECT
    service,
    file_month,
    pickup_month,
    CASE
        WHEN pickup_month IS NULL THEN 'unknown'
        WHEN pickup_month < file_month THEN 'before'
        WHEN pickup_month > file_month THEN 'after'
        ELSE 'inside'
    END AS placement,
    count(*) AS trips,
    sum(total_cents) / 100 AS total_amount
FROM trips
GROUP BY ALL
