SELECT device_id, time_bucket(INTERVAL 5 MINUTE, poll_ts) AS slot_start,
    count(DISTINCT [interface_id]) AS interfaces_polled,
    count(DISTINCT [interface_id]) FILTER (reboot_flag) AS interfaces_rebooted,
    count(DISTINCT [interface_id]) FILTER (reboot_flag AND raw_in < 0) AS interfaces_reset
FROM corrected_pairs
GROUP BY device_id, slot_start
HAVING interfaces_rebooted > 0
