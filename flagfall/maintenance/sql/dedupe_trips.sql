SELECT * EXCLUDE (file_id, file_month), count(*) AS copies, min(file_month) AS first_file_month
FROM yellow
GROUP BY ALL
