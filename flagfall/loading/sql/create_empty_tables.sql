WITH header AS (
    SELECT
        file_id,
        profile,
        unnest(['index'] || names) AS name,
        unnest(range(len(names) + 1))::INT AS ordinal
    FROM csv_verdicts
    WHERE NOT refused
),
inferred AS (
    SELECT
        file_id,
        name,
        CASE
            WHEN bool_and(is_bigint AND NOT contains(value, '.')) THEN 'bigint'
            WHEN bool_and(value IS NULL OR is_double) THEN 'double'
        END AS data_type
    FROM csv_fields
    GROUP BY file_id, name
)
SELECT
    file_id,
    ordinal,
    name AS column_name,
    if(ordinal = 0, 'bigint', coalesce(d.data_type, i.data_type, 'string')) AS data_type,
    d.data_type IS NOT NULL AS is_declared
FROM header
LEFT JOIN declared_columns d USING (profile, name)
LEFT JOIN inferred i USING (file_id, name)
