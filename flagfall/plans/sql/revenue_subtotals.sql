SELECT
    (3 - grouping(service) - grouping(borough) - grouping(zone))::INT AS depth,
    service,
    borough,
    zone,
    count(*) AS trips,
    sum(total_cents) / 100 AS total_amount
FROM trips
JOIN zones ON pulocationid = locationid
GROUP BY ROLLUP (service, borough, zone)
HAVING count(*) > 0
