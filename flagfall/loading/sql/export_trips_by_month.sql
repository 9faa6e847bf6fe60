SELECT
    month(pickup_at) AS month,
    'output_' || month(pickup_at) || '.parquet' AS output_name,
    count(*) AS row_count,
    sum(total_cents) / 100 AS total_amount
FROM trips
WHERE service = 'green' AND year(pickup_at) = 2025
GROUP BY ALL
