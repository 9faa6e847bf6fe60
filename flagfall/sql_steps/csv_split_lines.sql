-- The records, numbered per file and cut into fields that still have their quotes.
SELECT
    l.line_id,
    l.line,
    f.*,
    row_number() OVER (PARTITION BY file_id ORDER BY line_id) - 1 AS index,
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields,
    NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
        OR len(raw_fields) > len(names) AS bad_shape
FROM csv_lines l
JOIN csv_files f USING (file_id)
WHERE line <> ''
