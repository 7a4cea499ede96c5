SELECT * EXCLUDE (source_file, received_at, _row_hash),
    poll_ts < max(poll_ts) OVER () - INTERVAL 15 MINUTE AS silent
FROM typed_deliveries
WHERE poll_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id, interface_id ORDER BY poll_ts DESC, received_at, _row_hash) = 1
