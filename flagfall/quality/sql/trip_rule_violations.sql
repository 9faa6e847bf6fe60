WITH checked AS (
    SELECT
        service,
        file_month,
        seconds IS NULL AS no_time,
        coalesce(seconds <= 0 OR seconds > 86400, false) AS wrong_duration,
        coalesce(trip_distance <= 0 OR trip_distance >= 100, true) AS wrong_distance,
        coalesce(total_amount < 0, true) AS wrong_total,
        p.locationid IS NULL OR d.locationid IS NULL AS no_zone
    FROM trips
    LEFT JOIN taxi_zones p ON pulocationid = p.locationid
    LEFT JOIN taxi_zones d ON dolocationid = d.locationid
)
SELECT
    service,
    file_month,
    count(*) AS trips,
    count(*) FILTER (no_time) AS missing_time,
    count(*) FILTER (wrong_duration) AS bad_duration,
    count(*) FILTER (wrong_distance) AS bad_distance,
    count(*) FILTER (wrong_total) AS bad_total,
    count(*) FILTER (no_zone) AS unknown_zone,
    count(*) FILTER (
        NOT (no_time OR wrong_duration OR wrong_distance OR wrong_total OR no_zone)
    ) AS clean
FROM checked
GROUP BY ALL
