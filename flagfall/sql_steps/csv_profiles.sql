-- The CSV files with the profile that each is read under.
SELECT
    *,
    CASE
        WHEN is_zones THEN 'zones'
        WHEN contains(lower(path), 'green') THEN 'green'
        ELSE 'yellow'
    END AS profile
FROM source_files
WHERE NOT ends_with(lower(path), '.parquet')
