SELECT label AS pickup_loc, sum(total_cents) / 100 AS total_amount
FROM trips
JOIN zones ON pulocationid = locationid
WHERE service = 'green' AND file_month = '2025-11' AND pickup_date = '2025-11-18'
GROUP BY label
ORDER BY sum(total_cents) DESC NULLS LAST, label
LIMIT 1
