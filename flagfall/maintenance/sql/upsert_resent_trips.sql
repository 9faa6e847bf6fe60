SELECT * FROM corrected_green
