SELECT * FROM label_indexes
