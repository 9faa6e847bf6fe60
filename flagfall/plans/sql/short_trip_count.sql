SELECT count(*) AS count
FROM green
WHERE file_month = '2025-11'
    AND trip_distance <= 1
    AND strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11'
