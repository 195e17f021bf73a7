SELECT * EXCLUDE (sent_at, payload, day, blank) FROM decoded_messages
