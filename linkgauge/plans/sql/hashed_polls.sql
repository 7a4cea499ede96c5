-- Delivered polls with empty text as null, and their row hashes.
SELECT *, sha256(concat_ws('||',
    coalesce(device_id, '<null>'), coalesce(interface_id, '<null>'), coalesce(poll_ts, '<null>'),
    coalesce(in_octets, '<null>'), coalesce(out_octets, '<null>'),
    coalesce(if_speed_mbps, '<null>'), coalesce(admin_status, '<null>'),
    coalesce(sys_uptime_s, '<null>'), coalesce(poll_id, '<null>'))) AS _row_hash
FROM (
    SELECT nullif(COLUMNS(* EXCLUDE (source_file, received_at)), ''), source_file, received_at
    FROM if_polls
)
