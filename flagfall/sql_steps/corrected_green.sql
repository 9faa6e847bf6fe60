-- The green trips after the winning resends have replaced those with their key.
SELECT g.* EXCLUDE (file_id, file_month), NULL::BIGINT AS resend_id
FROM green g
ANTI JOIN winning_resends r
    ON g.vendorid IS NOT DISTINCT FROM r.vendorid
    AND g.lpep_pickup_datetime IS NOT DISTINCT FROM r.lpep_pickup_datetime
    AND g.lpep_dropoff_datetime IS NOT DISTINCT FROM r.lpep_dropoff_datetime
    AND g.pulocationid IS NOT DISTINCT FROM r.pulocationid
    AND g.dolocationid IS NOT DISTINCT FROM r.dolocationid
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at) FROM winning_resends
