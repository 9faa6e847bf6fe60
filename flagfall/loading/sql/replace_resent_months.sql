WITH held AS (
    SELECT last(file_id ORDER BY arrived_at, file_id) AS file_id
    FROM csv_verdicts
    WHERE NOT refused
    GROUP BY profile, file_month
)
SELECT
    profile AS service,
    file_month,
    file_id,
    count(*) AS row_count,
    sum(round(trip.total_amount * 100)::BIGINT) / 100 AS total_amount
FROM csv_trips
JOIN held USING (file_id)
GROUP BY ALL
