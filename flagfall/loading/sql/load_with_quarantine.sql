WITH sorted AS (
    SELECT *, header_ok AND outcome = 'good' AS is_loaded FROM csv_trips
)
SELECT
    line_id,
    file_id,
    CASE WHEN is_loaded THEN 'loaded' WHEN header_ok THEN outcome ELSE 'bad_header' END AS outcome,
    if(header_ok, bad_column, NULL) AS bad_column,
    if(is_loaded, NULL, line) AS raw_line,
    if(is_loaded, trip.pickup_at, NULL) AS pickup_at,
    if(is_loaded, trip.pulocationid, NULL) AS pulocationid,
    if(is_loaded, trip.total_amount, NULL) AS total_amount
FROM sorted
