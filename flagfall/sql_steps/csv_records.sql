-- Every record with its outcome, and for a good one its values by header name.
WITH judged AS (
    SELECT
        line_id,
        arg_min(name, ordinal) FILTER (bad_value) AS bad_column,
        map_from_entries(list((name, value))) AS by_name
    FROM csv_fields
    GROUP BY line_id
)
SELECT
    l.* EXCLUDE (raw_fields, bad_shape),
    bad_column,
    CASE
        WHEN bad_shape THEN 'bad_shape'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
        ELSE 'good'
    END AS outcome,
    if(outcome = 'good', by_name, NULL) AS text
FROM csv_split_lines l
LEFT JOIN judged USING (line_id)
