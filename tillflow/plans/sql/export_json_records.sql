SELECT ingest_seq, day::VARCHAR AS sale_date, 32 AS key_count, * EXCLUDE (ingest_seq, day) FROM stored
