SELECT * EXCLUDE (line_id, day) FROM export_records
