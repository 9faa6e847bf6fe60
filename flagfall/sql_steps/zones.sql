-- The zone lookup with labels.
SELECT *, concat(borough, ' | ', zone) AS label FROM taxi_zones
