-- One row per record of a good shape and header name; value is null where the field is missing.
WITH raw AS (
    SELECT
        file_id, line_id, profile, unnest(names) AS name, unnest(raw_fields) AS raw,
        generate_subscripts(names, 1) AS ordinal
    FROM csv_split_lines
    WHERE NOT bad_shape
)
SELECT
    file_id,
    line_id,
    name,
    ordinal,
    data_type,
    coalesce(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS field,
    if(field IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ), NULL, field) AS value,
    regexp_full_match(value, '[+-]?[0-9]+(\.0)?')
        AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
    regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
        AND try_cast(value AS TIMESTAMP) IS NOT NULL AS is_time,
    value IS NOT NULL AND NOT CASE data_type
        WHEN 'bigint' THEN is_bigint
        WHEN 'double' THEN is_double
        WHEN 'timestamp_ntz' THEN is_time
        ELSE true
    END AS bad_value
FROM raw
LEFT JOIN declared_columns USING (profile, name)
