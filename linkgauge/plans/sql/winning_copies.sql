SELECT * FROM typed_deliveries
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY received_at, _row_hash, source_file) = 1
