SELECT poll_id, device_id, interface_id, bucket_start, elapsed_s, sys_uptime_s, wrap_flag,
    in_octets_delta
FROM corrected_pairs
WHERE up_d >= 0 AND sys_uptime_s < elapsed_s
