-- The CSV files with their headers' names.
SELECT
    *,
    coalesce([
        if(name LIKE '"%', replace(name[2:-2], '""', '"'), name)
        FOR name IN regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ], []) AS names,
    len(names) = list_unique([lower(name) FOR name IN names])
    AND (profile = 'zones' OR list_has_all(names, [
        if(profile = 'green', 'lpep', 'tpep') || suffix
        FOR suffix IN ['_pickup_datetime', '_dropoff_datetime']
    ])) AS header_ok
FROM csv_profiles
