WITH new_zones AS (
    SELECT
        text['LocationID']::BIGINT AS locationid,
        arg_max(concat(text['Borough'], ' | ', text['Zone']), line_id) AS label
    FROM csv_records
    WHERE path = 'landing/taxi_zone_lookup.csv' AND text['LocationID'] IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT locationid, o.label AS old_label, n.label AS new_label
    FROM zones o
    FULL JOIN new_zones n USING (locationid)
    WHERE o.label IS DISTINCT FROM n.label
)
SELECT
    locationid,
    CASE
        WHEN old_label IS NULL THEN 'added'
        WHEN new_label IS NULL THEN 'retired'
        ELSE 'relabelled'
    END AS change_type,
    old_label,
    new_label,
    (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickups,
    (SELECT count(*) FROM trips WHERE dolocationid = locationid) AS dropoffs
FROM changes
