-- Every CSV file with its counts of records and bad lines.
WITH counts AS (
    SELECT
        file_id,
        count(*) AS lines,
        count(*) FILTER (outcome = 'bad_shape') AS shapes,
        count(*) FILTER (outcome = 'bad_value') AS malformed,
        min(line_id) FILTER (outcome <> 'good') AS first_bad_line_id
    FROM csv_records
    GROUP BY file_id
)
SELECT
    f.*,
    coalesce(lines, 0) AS records,
    coalesce(shapes, 0) AS bad_shape,
    coalesce(malformed, 0) AS bad_value,
    first_bad_line_id,
    NOT header_ok OR first_bad_line_id IS NOT NULL AS refused
FROM csv_files f
LEFT JOIN counts USING (file_id)
