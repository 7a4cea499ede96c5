SELECT poll_id, device_id, interface_id, poll_ts, reboots_so_far,
    try_cast(sum(coalesce(in_octets_delta, 0)) OVER w AS BIGINT) AS in_since_reboot,
    try_cast(sum(coalesce(out_octets_delta, 0)) OVER w AS BIGINT) AS out_since_reboot
FROM accumulated_pairs
WINDOW w AS (PARTITION BY device_id, interface_id, reboots_so_far ORDER BY place)
