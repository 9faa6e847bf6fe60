SELECT file_id, name AS column_name, field AS token, count(*) AS occurrences
FROM csv_fields
WHERE value IS NULL AND line_id IN (SELECT line_id FROM csv_records WHERE outcome = 'good')
GROUP BY ALL
