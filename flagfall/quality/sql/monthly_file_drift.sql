WITH cells AS (
    SELECT service, file_month AS month, column_name, value
    FROM (
        SELECT service, file_month, trip_distance, fare_amount, tip_amount, total_amount,
            COLUMNS(['vendorid', 'ratecodeid', 'payment_type', 'pulocationid', 'dolocationid'])::DOUBLE
        FROM trips
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (service, file_month))))
),
months AS (
    SELECT *, lag(file_month) OVER (PARTITION BY service ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT service, file_month FROM trips)
    QUALIFY previous_month IS NOT NULL
),
counted AS (
    SELECT
        months.*, column_name, value,
        count(value) FILTER (month = file_month) AS a,
        count(value) FILTER (month = previous_month) AS b
    FROM months
    JOIN cells ON cells.service = months.service AND month IN (file_month, previous_month)
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        abs(a * sum(b) OVER whole - b * sum(a) OVER whole) AS gap,
        abs(sum(a) OVER so_far * sum(b) OVER whole - sum(b) OVER so_far * sum(a) OVER whole)
            AS gap_so_far
    FROM counted
    WINDOW whole AS (PARTITION BY service, file_month, column_name),
        so_far AS (whole ORDER BY value)
)
SELECT
    service, file_month, column_name, previous_month,
    sum(a)::BIGINT AS value_count,
    sum(b)::BIGINT AS previous_count,
    if(regexp_matches(column_name, 'distance|amount'), max(gap_so_far), sum(gap) / 2)
        / nullif(sum(a) * sum(b), 0) AS drift
FROM gaps
GROUP BY service, file_month, column_name, previous_month
