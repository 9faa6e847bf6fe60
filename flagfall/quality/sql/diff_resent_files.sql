WITH pairs AS (
    SELECT
        profile AS service,
        file_month,
        first(file_id ORDER BY arrived_at, file_id) AS old_file_id,
        last(file_id ORDER BY arrived_at, file_id) AS new_file_id
    FROM csv_files
    WHERE NOT is_zones AND file_month IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
),
copies AS (
    SELECT
        old_file_id,
        count(*) FILTER (file_id = old_file_id) AS a,
        count(*) FILTER (file_id = new_file_id) AS b
    FROM csv_trips
    JOIN pairs ON file_id IN (old_file_id, new_file_id)
    WHERE outcome = 'good'
    GROUP BY old_file_id, trip
)
SELECT
    pairs.*,
    coalesce(sum(least(a, b)), 0)::BIGINT AS unchanged,
    sum(greatest(a - b, 0))::BIGINT AS removed,
    sum(greatest(b - a, 0))::BIGINT AS added
FROM pairs
LEFT JOIN copies USING (old_file_id)
GROUP BY ALL
