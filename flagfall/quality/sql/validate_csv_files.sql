SELECT file_id, path, profile, header_ok, records, bad_shape, bad_value, first_bad_line_id, refused
FROM csv_verdicts
