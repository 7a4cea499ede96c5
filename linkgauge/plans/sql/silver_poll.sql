SELECT * EXCLUDE (source_file, received_at, _row_hash) FROM winning_copies
